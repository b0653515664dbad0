-- The 23 assertions over the six models; a check passes with zero failures.
SELECT model, "check", column_name, failures, failures = 0 AS passed FROM (
    SELECT 'staging_hospitals' AS model, 'unique' AS "check", 'facility_id' AS column_name,
           (SELECT count(*) FROM (SELECT facility_id FROM staging_hospitals WHERE facility_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'staging_hospitals', 'not_null', 'facility_id', count(*) FILTER (WHERE facility_id IS NULL) FROM staging_hospitals
    UNION ALL SELECT 'staging_hospitals', 'not_null', 'facility_name', count(*) FILTER (WHERE facility_name IS NULL) FROM staging_hospitals
    UNION ALL SELECT 'staging_hospitals', 'not_null', 'state', count(*) FILTER (WHERE state IS NULL) FROM staging_hospitals
    UNION ALL SELECT 'staging_measures', 'not_null', 'measure_id', count(*) FILTER (WHERE measure_id IS NULL) FROM staging_measures
    UNION ALL SELECT 'staging_measures', 'not_null', 'measure_domain', count(*) FILTER (WHERE measure_domain IS NULL) FROM staging_measures
    UNION ALL SELECT 'staging_measures', 'not_null', 'measure_type', count(*) FILTER (WHERE measure_type IS NULL) FROM staging_measures
    UNION ALL SELECT 'staging_measures', 'accepted_values', 'measure_type',
           count(DISTINCT measure_type) FILTER (WHERE measure_type NOT IN ('PERCENT', 'LINEAR_SCORE', 'STAR_RATING'))
           FROM staging_measures
    UNION ALL SELECT 'staging_survey_responses', 'not_null', 'facility_id', count(*) FILTER (WHERE facility_id IS NULL) FROM staging_survey_responses
    UNION ALL SELECT 'staging_survey_responses', 'not_null', 'survey_measure_id', count(*) FILTER (WHERE survey_measure_id IS NULL) FROM staging_survey_responses
    UNION ALL SELECT 'geography_dimension', 'unique', 'geo_key',
           (SELECT count(*) FROM (SELECT geo_key FROM geography_dimension WHERE geo_key IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'geography_dimension', 'not_null', 'geo_key', count(*) FILTER (WHERE geo_key IS NULL) FROM geography_dimension
    UNION ALL SELECT 'geography_dimension', 'not_null', 'state', count(*) FILTER (WHERE state IS NULL) FROM geography_dimension
    UNION ALL SELECT 'geography_dimension', 'not_null', 'region', count(*) FILTER (WHERE region IS NULL) FROM geography_dimension
    UNION ALL SELECT 'hospital_history_scd2', 'unique', 'hospital_version_key',
           (SELECT count(*) FROM (SELECT hospital_version_key FROM hospital_history_scd2
                                  WHERE hospital_version_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'hospital_history_scd2', 'not_null', 'hospital_version_key', count(*) FILTER (WHERE hospital_version_key IS NULL) FROM hospital_history_scd2
    UNION ALL SELECT 'hospital_history_scd2', 'not_null', 'facility_id', count(*) FILTER (WHERE facility_id IS NULL) FROM hospital_history_scd2
    UNION ALL SELECT 'hospital_history_scd2', 'not_null', 'is_current', count(*) FILTER (WHERE is_current IS NULL) FROM hospital_history_scd2
    UNION ALL SELECT 'survey_results_fact', 'unique', 'facility_id',
           (SELECT count(*) FROM (SELECT facility_id FROM survey_results_fact WHERE facility_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'survey_results_fact', 'not_null', 'facility_id', count(*) FILTER (WHERE facility_id IS NULL) FROM survey_results_fact
    UNION ALL SELECT 'survey_results_fact', 'star_range', 'overall_star_rating',
           count(*) FILTER (WHERE overall_star_rating IS NOT NULL AND (overall_star_rating < 1 OR overall_star_rating > 5))
           FROM survey_results_fact
    UNION ALL SELECT 'survey_results_fact', 'percent_range', 'nurse_comm_always_pct,doctor_comm_always_pct,cleanliness_always_pct',
           count(*) FILTER (WHERE (nurse_comm_always_pct IS NOT NULL AND (nurse_comm_always_pct < 0 OR nurse_comm_always_pct > 100))
                               OR (doctor_comm_always_pct IS NOT NULL AND (doctor_comm_always_pct < 0 OR doctor_comm_always_pct > 100))
                               OR (cleanliness_always_pct IS NOT NULL AND (cleanliness_always_pct < 0 OR cleanliness_always_pct > 100)))
           FROM survey_results_fact
    UNION ALL SELECT 'survey_results_fact', 'min_rows', CAST(NULL AS VARCHAR),
           CAST(CASE WHEN count(*) < 4000 THEN 1 ELSE 0 END AS BIGINT) FROM survey_results_fact
) r
