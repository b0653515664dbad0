-- Facilities, loads and rows per survey period found in landing.
SELECT CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(start_date, '%m/%d/%Y') AS DATE) END AS survey_start_date, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(end_date, '%m/%d/%Y') AS DATE) END AS survey_end_date,
       count(DISTINCT facility_id) AS facilities, count(DISTINCT _loaded_at) AS loads, count(*) AS rows,
       min(_loaded_at) AS first_loaded, max(_loaded_at) AS last_loaded
FROM survey_landing
GROUP BY 1, 2
