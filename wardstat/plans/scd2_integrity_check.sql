-- Facilities whose type-2 history breaks the interval rules.
WITH per AS (
    SELECT facility_id,
           count(*) AS versions,
           count(*) FILTER (WHERE is_current) AS currents,
           count(*) FILTER (WHERE valid_from = valid_to) AS zero_len,
           count(hospital_version_key) - count(DISTINCT hospital_version_key) AS repeats
    FROM hospital_history_scd2
    GROUP BY facility_id
)
SELECT facility_id, 'current_count' AS issue, versions FROM per WHERE currents <> 1
UNION ALL SELECT facility_id, 'zero_length', versions FROM per WHERE zero_len > 0
UNION ALL SELECT facility_id, 'shared_key', versions FROM per WHERE repeats > 0
