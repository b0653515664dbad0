-- Landing rows, facilities, measures and NULL ids per whole hour of load time.
SELECT date_trunc('hour', _loaded_at) AS window_start, count(*) AS rows,
       count(DISTINCT facility_id) AS facilities, count(DISTINCT survey_measure_id) AS measures,
       count(*) FILTER (WHERE facility_id IS NULL) AS null_ids
FROM survey_landing
WHERE _loaded_at IS NOT NULL
GROUP BY 1
