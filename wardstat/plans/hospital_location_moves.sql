-- Facilities with more than one location across their type-2 versions.
SELECT facility_id,
       count(DISTINCT (state, county_parish, zip_code)) AS locations,
       max(zip_code) FILTER (WHERE is_current) AS current_zip
FROM hospital_history_scd2
WHERE facility_id IS NOT NULL
GROUP BY facility_id
HAVING count(DISTINCT (state, county_parish, zip_code)) > 1
