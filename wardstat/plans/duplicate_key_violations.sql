-- Repeated non-NULL values behind the four uniqueness assertions.
SELECT 'staging_hospitals' AS model, 'facility_id' AS column_name, facility_id AS value, count(*) AS occurrences
FROM staging_hospitals WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1
UNION ALL
SELECT 'geography_dimension', 'geo_key', geo_key, count(*)
FROM geography_dimension WHERE geo_key IS NOT NULL GROUP BY geo_key HAVING count(*) > 1
UNION ALL
SELECT 'hospital_history_scd2', 'hospital_version_key', hospital_version_key, count(*)
FROM hospital_history_scd2 WHERE hospital_version_key IS NOT NULL GROUP BY hospital_version_key HAVING count(*) > 1
UNION ALL
SELECT 'survey_results_fact', 'facility_id', facility_id, count(*)
FROM survey_results_fact WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1
