-- Ids that are another id with its leading zeros stripped.
WITH ids AS (
    SELECT facility_id, count(*) AS n FROM survey_landing WHERE facility_id IS NOT NULL GROUP BY 1
), padded AS (
    SELECT facility_id AS full_id,
           CASE WHEN ltrim(facility_id, '0') = '' THEN '0' ELSE ltrim(facility_id, '0') END AS short_id,
           n AS full_rows
    FROM ids WHERE facility_id LIKE '0%'
)
SELECT p.short_id, p.full_id, s.n AS short_rows, p.full_rows
FROM padded p JOIN ids s ON s.facility_id = p.short_id
WHERE p.short_id <> p.full_id
