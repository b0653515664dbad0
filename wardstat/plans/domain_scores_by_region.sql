-- Mean, min and max linear score of each domain per region.
WITH v AS (
    SELECT region, 'Nurse Communication' AS domain, nurse_comm_linear_score AS value FROM survey_results_fact
    UNION ALL
    SELECT region, 'Doctor Communication' AS domain, doctor_comm_linear_score AS value FROM survey_results_fact
    UNION ALL
    SELECT region, 'Staff Responsiveness' AS domain, staff_responsive_linear_score AS value FROM survey_results_fact
    UNION ALL
    SELECT region, 'Medicine Communication' AS domain, med_comm_linear_score AS value FROM survey_results_fact
    UNION ALL
    SELECT region, 'Cleanliness' AS domain, cleanliness_linear_score AS value FROM survey_results_fact
    UNION ALL
    SELECT region, 'Quietness' AS domain, quietness_linear_score AS value FROM survey_results_fact
    UNION ALL
    SELECT region, 'Discharge Information' AS domain, discharge_linear_score AS value FROM survey_results_fact
    UNION ALL
    SELECT region, 'Overall Rating' AS domain, overall_rating_linear_score AS value FROM survey_results_fact
    UNION ALL
    SELECT region, 'Recommendation' AS domain, recommend_linear_score AS value FROM survey_results_fact
)
SELECT region, domain, count(*) AS hospitals_scored, avg(CAST(value AS DOUBLE)) AS mean_score,
       min(value) AS min_score, max(value) AS max_score
FROM v WHERE value IS NOT NULL
GROUP BY region, domain
