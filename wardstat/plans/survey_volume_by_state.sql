-- Survey volume and response rates per state.
SELECT state, count(*) AS hospitals, CAST(sum(completed_surveys) AS BIGINT) AS total_completed,
       avg(CAST(response_rate_pct AS DOUBLE)) AS avg_response_rate,
       min(survey_start_date) AS earliest_start, max(survey_end_date) AS latest_end
FROM survey_results_fact
GROUP BY state
