-- Every landing row with values and dates typed by the staging rules.
SELECT facility_id, survey_measure_id,
       TRY_CAST(TRY_CAST(trim(star_rating) AS DECIMAL(38, 0)) AS BIGINT) AS star_rating,
       TRY_CAST(trim(answer_percent) AS DECIMAL(5, 2)) AS answer_percent,
       TRY_CAST(trim(linear_mean_value) AS DECIMAL(5, 2)) AS linear_mean_value,
       TRY_CAST(TRY_CAST(trim(completed_surveys) AS DECIMAL(38, 0)) AS BIGINT) AS completed_surveys,
       TRY_CAST(trim(response_rate_pct) AS DECIMAL(5, 2)) AS response_rate_pct,
       CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(start_date, '%m/%d/%Y') AS DATE) END AS survey_start_date,
       CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(end_date, '%m/%d/%Y') AS DATE) END AS survey_end_date,
       _loaded_at
FROM survey_landing
