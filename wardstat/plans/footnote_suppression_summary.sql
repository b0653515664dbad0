-- Footnoted values among the latest raw rows, by measure type and footnote.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY facility_id, survey_measure_id ORDER BY _loaded_at DESC NULLS LAST, facility_name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, county_parish DESC NULLS LAST, telephone_number DESC NULLS LAST, survey_question DESC NULLS LAST, survey_answer_desc DESC NULLS LAST, star_rating DESC NULLS LAST, star_rating_footnote DESC NULLS LAST, answer_percent DESC NULLS LAST, answer_percent_footnote DESC NULLS LAST, linear_mean_value DESC NULLS LAST, completed_surveys DESC NULLS LAST, completed_surveys_fn DESC NULLS LAST, response_rate_pct DESC NULLS LAST, response_rate_pct_fn DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST) AS rn
        FROM survey_landing
    ) t WHERE rn = 1
), typed AS (
    SELECT CASE WHEN survey_measure_id LIKE '%LINEAR_SCORE' THEN 'LINEAR_SCORE'
                WHEN survey_measure_id LIKE '%STAR_RATING' THEN 'STAR_RATING'
                ELSE 'PERCENT' END AS measure_type,
           coalesce(answer_percent_footnote, star_rating_footnote) AS footnote,
           TRY_CAST(TRY_CAST(trim(star_rating) AS DECIMAL(38, 0)) AS BIGINT) AS s, TRY_CAST(trim(answer_percent) AS DECIMAL(5, 2)) AS a, TRY_CAST(trim(linear_mean_value) AS DECIMAL(5, 2)) AS l
    FROM kept
)
SELECT measure_type, footnote, count(*) AS rows,
       count(*) FILTER (WHERE s IS NOT NULL OR a IS NOT NULL OR l IS NOT NULL) AS valued
FROM typed WHERE footnote IS NOT NULL
GROUP BY 1, 2
