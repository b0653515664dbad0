-- Rows per model after a full refresh.
SELECT 'staging_hospitals' AS model, count(*) AS row_count FROM staging_hospitals
UNION ALL SELECT 'staging_measures', count(*) FROM staging_measures
UNION ALL SELECT 'staging_survey_responses', count(*) FROM staging_survey_responses
UNION ALL SELECT 'geography_dimension', count(*) FROM geography_dimension
UNION ALL SELECT 'hospital_history_scd2', count(*) FROM hospital_history_scd2
UNION ALL SELECT 'survey_results_fact', count(*) FROM survey_results_fact
