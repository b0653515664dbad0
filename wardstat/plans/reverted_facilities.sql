-- Facilities whose name returned to an earlier value after a change.
WITH t AS (
    SELECT * FROM (
        SELECT facility_id, _loaded_at, facility_name, address, city, state, zip_code, county_parish, telephone_number,
               row_number() OVER (PARTITION BY facility_id, _loaded_at ORDER BY facility_name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, county_parish DESC NULLS LAST, telephone_number DESC NULLS LAST) AS rn
        FROM survey_landing WHERE facility_id IS NOT NULL AND _loaded_at IS NOT NULL
    ) x WHERE rn = 1
), p AS (
    SELECT facility_id, _loaded_at, facility_name,
           lag(_loaded_at) OVER w AS prev_at, lag(facility_name) OVER w AS prev_name
    FROM t WINDOW w AS (PARTITION BY facility_id ORDER BY _loaded_at)
), rev AS (
    SELECT facility_id, count(*) AS reverts FROM p
    WHERE prev_at IS NOT NULL AND facility_name IS DISTINCT FROM prev_name
      AND EXISTS (SELECT 1 FROM t t2 WHERE t2.facility_id = p.facility_id
                  AND t2.facility_name IS NOT DISTINCT FROM p.facility_name AND t2._loaded_at < p._loaded_at)
    GROUP BY 1
)
SELECT r.facility_id, r.reverts, h.facility_name AS current_name,
       (SELECT max(x.facility_name) FROM hospital_history_scd2 x
        WHERE x.is_current AND x.facility_id = r.facility_id) AS history_current_name
FROM rev r LEFT JOIN staging_hospitals h ON h.facility_id = r.facility_id
