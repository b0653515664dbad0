-- Raw names of one facility that differ only in case or white space.
WITH names AS (
    SELECT facility_id, facility_name, count(*) AS n,
           lower(trim(regexp_replace(facility_name, '\s+', ' ', 'g'))) AS normalized_name
    FROM survey_landing
    WHERE facility_id IS NOT NULL AND facility_name IS NOT NULL
    GROUP BY facility_id, facility_name
)
SELECT facility_id, normalized_name, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM names GROUP BY facility_id, normalized_name HAVING count(*) >= 2
