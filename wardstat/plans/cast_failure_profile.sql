-- Per typed column: non-NULL texts, failures of the staging cast, and the commonest failure.
WITH u AS (
    SELECT 'star_rating' AS column_name, star_rating AS text, TRY_CAST(TRY_CAST(trim(star_rating) AS DECIMAL(38, 0)) AS BIGINT) IS NULL AS bad FROM survey_landing WHERE star_rating IS NOT NULL
    UNION ALL
    SELECT 'answer_percent' AS column_name, answer_percent AS text, TRY_CAST(trim(answer_percent) AS DECIMAL(5, 2)) IS NULL AS bad FROM survey_landing WHERE answer_percent IS NOT NULL
    UNION ALL
    SELECT 'linear_mean_value' AS column_name, linear_mean_value AS text, TRY_CAST(trim(linear_mean_value) AS DECIMAL(5, 2)) IS NULL AS bad FROM survey_landing WHERE linear_mean_value IS NOT NULL
    UNION ALL
    SELECT 'completed_surveys' AS column_name, completed_surveys AS text, TRY_CAST(TRY_CAST(trim(completed_surveys) AS DECIMAL(38, 0)) AS BIGINT) IS NULL AS bad FROM survey_landing WHERE completed_surveys IS NOT NULL
    UNION ALL
    SELECT 'response_rate_pct' AS column_name, response_rate_pct AS text, TRY_CAST(trim(response_rate_pct) AS DECIMAL(5, 2)) IS NULL AS bad FROM survey_landing WHERE response_rate_pct IS NOT NULL
    UNION ALL
    SELECT 'start_date' AS column_name, start_date AS text, CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(start_date, '%m/%d/%Y') AS DATE) END IS NULL AS bad FROM survey_landing WHERE start_date IS NOT NULL
    UNION ALL
    SELECT 'end_date' AS column_name, end_date AS text, CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(end_date, '%m/%d/%Y') AS DATE) END IS NULL AS bad FROM survey_landing WHERE end_date IS NOT NULL
), totals AS (
    SELECT column_name, count(*) AS non_null, count(*) FILTER (WHERE bad) AS failed FROM u GROUP BY 1
), ex AS (
    SELECT column_name, text, count(*) AS n FROM u WHERE bad GROUP BY 1, 2
), best AS (
    SELECT column_name, text FROM (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, text ASC) AS rn FROM ex
    ) b WHERE rn = 1
)
SELECT c.column_name, coalesce(t.non_null, 0) AS non_null, coalesce(t.failed, 0) AS failed, b.text AS example
FROM (VALUES ('star_rating', 0), ('answer_percent', 1), ('linear_mean_value', 2), ('completed_surveys', 3), ('response_rate_pct', 4), ('start_date', 5), ('end_date', 6)) c(column_name, pos)
LEFT JOIN totals t ON t.column_name = c.column_name
LEFT JOIN best b ON b.column_name = c.column_name
