-- Rows per (region, state) partition of the exported scorecards.
SELECT region, state, count(*) AS rows FROM survey_results_fact GROUP BY region, state
