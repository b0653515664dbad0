-- Facility ids holding more than 1% of the landing rows that have an id, with exact counts.
WITH c AS (
    SELECT facility_id, CAST(count(*) AS DOUBLE) AS est_rows FROM survey_landing
    WHERE facility_id IS NOT NULL GROUP BY facility_id
), n AS (
    SELECT count(*) AS n FROM survey_landing WHERE facility_id IS NOT NULL
)
SELECT facility_id, est_rows, est_rows / n AS share FROM c, n WHERE est_rows > 0.01 * n
