-- Typed landing values outside their allowed range, one alert per row and column.
SELECT facility_id, survey_measure_id, _loaded_at, 'star_rating' AS column_name, star_rating AS raw_value,
       CAST(v AS DECIMAL(20, 2)) AS value
FROM (SELECT *, TRY_CAST(TRY_CAST(trim(star_rating) AS DECIMAL(38, 0)) AS BIGINT) AS v FROM survey_landing) t
WHERE v IS NOT NULL AND (v < 1 OR v > 5)
UNION ALL
SELECT facility_id, survey_measure_id, _loaded_at, 'answer_percent' AS column_name, answer_percent AS raw_value,
       CAST(v AS DECIMAL(20, 2)) AS value
FROM (SELECT *, TRY_CAST(trim(answer_percent) AS DECIMAL(5, 2)) AS v FROM survey_landing) t
WHERE v IS NOT NULL AND (v < 0 OR v > 100)
UNION ALL
SELECT facility_id, survey_measure_id, _loaded_at, 'linear_mean_value' AS column_name, linear_mean_value AS raw_value,
       CAST(v AS DECIMAL(20, 2)) AS value
FROM (SELECT *, TRY_CAST(trim(linear_mean_value) AS DECIMAL(5, 2)) AS v FROM survey_landing) t
WHERE v IS NOT NULL AND (v < 0 OR v > 100)
UNION ALL
SELECT facility_id, survey_measure_id, _loaded_at, 'response_rate_pct' AS column_name, response_rate_pct AS raw_value,
       CAST(v AS DECIMAL(20, 2)) AS value
FROM (SELECT *, TRY_CAST(trim(response_rate_pct) AS DECIMAL(5, 2)) AS v FROM survey_landing) t
WHERE v IS NOT NULL AND (v < 0 OR v > 100)
UNION ALL
SELECT facility_id, survey_measure_id, _loaded_at, 'completed_surveys' AS column_name, completed_surveys AS raw_value,
       CAST(v AS DECIMAL(20, 2)) AS value
FROM (SELECT *, TRY_CAST(TRY_CAST(trim(completed_surveys) AS DECIMAL(38, 0)) AS BIGINT) AS v FROM survey_landing) t
WHERE v IS NOT NULL AND (v < 0)
