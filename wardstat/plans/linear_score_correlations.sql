-- Pearson correlation of every pair of linear scores.
SELECT * FROM (
    SELECT 'nurse_comm_linear_score' AS column_a, 'doctor_comm_linear_score' AS column_b,
           count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND doctor_comm_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND doctor_comm_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN doctor_comm_linear_score IS NOT NULL THEN CAST(nurse_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN nurse_comm_linear_score IS NOT NULL THEN CAST(doctor_comm_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(nurse_comm_linear_score AS DOUBLE), CAST(doctor_comm_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'nurse_comm_linear_score' AS column_a, 'staff_responsive_linear_score' AS column_b,
           count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND staff_responsive_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND staff_responsive_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN staff_responsive_linear_score IS NOT NULL THEN CAST(nurse_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN nurse_comm_linear_score IS NOT NULL THEN CAST(staff_responsive_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(nurse_comm_linear_score AS DOUBLE), CAST(staff_responsive_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'nurse_comm_linear_score' AS column_a, 'med_comm_linear_score' AS column_b,
           count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND med_comm_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND med_comm_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN med_comm_linear_score IS NOT NULL THEN CAST(nurse_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN nurse_comm_linear_score IS NOT NULL THEN CAST(med_comm_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(nurse_comm_linear_score AS DOUBLE), CAST(med_comm_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'nurse_comm_linear_score' AS column_a, 'cleanliness_linear_score' AS column_b,
           count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND cleanliness_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND cleanliness_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN cleanliness_linear_score IS NOT NULL THEN CAST(nurse_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN nurse_comm_linear_score IS NOT NULL THEN CAST(cleanliness_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(nurse_comm_linear_score AS DOUBLE), CAST(cleanliness_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'nurse_comm_linear_score' AS column_a, 'quietness_linear_score' AS column_b,
           count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN quietness_linear_score IS NOT NULL THEN CAST(nurse_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN nurse_comm_linear_score IS NOT NULL THEN CAST(quietness_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(nurse_comm_linear_score AS DOUBLE), CAST(quietness_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'nurse_comm_linear_score' AS column_a, 'discharge_linear_score' AS column_b,
           count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN discharge_linear_score IS NOT NULL THEN CAST(nurse_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN nurse_comm_linear_score IS NOT NULL THEN CAST(discharge_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(nurse_comm_linear_score AS DOUBLE), CAST(discharge_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'nurse_comm_linear_score' AS column_a, 'overall_rating_linear_score' AS column_b,
           count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN overall_rating_linear_score IS NOT NULL THEN CAST(nurse_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN nurse_comm_linear_score IS NOT NULL THEN CAST(overall_rating_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(nurse_comm_linear_score AS DOUBLE), CAST(overall_rating_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'nurse_comm_linear_score' AS column_a, 'recommend_linear_score' AS column_b,
           count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE nurse_comm_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN recommend_linear_score IS NOT NULL THEN CAST(nurse_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN nurse_comm_linear_score IS NOT NULL THEN CAST(recommend_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(nurse_comm_linear_score AS DOUBLE), CAST(recommend_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'doctor_comm_linear_score' AS column_a, 'staff_responsive_linear_score' AS column_b,
           count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND staff_responsive_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND staff_responsive_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN staff_responsive_linear_score IS NOT NULL THEN CAST(doctor_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN doctor_comm_linear_score IS NOT NULL THEN CAST(staff_responsive_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(doctor_comm_linear_score AS DOUBLE), CAST(staff_responsive_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'doctor_comm_linear_score' AS column_a, 'med_comm_linear_score' AS column_b,
           count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND med_comm_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND med_comm_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN med_comm_linear_score IS NOT NULL THEN CAST(doctor_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN doctor_comm_linear_score IS NOT NULL THEN CAST(med_comm_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(doctor_comm_linear_score AS DOUBLE), CAST(med_comm_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'doctor_comm_linear_score' AS column_a, 'cleanliness_linear_score' AS column_b,
           count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND cleanliness_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND cleanliness_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN cleanliness_linear_score IS NOT NULL THEN CAST(doctor_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN doctor_comm_linear_score IS NOT NULL THEN CAST(cleanliness_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(doctor_comm_linear_score AS DOUBLE), CAST(cleanliness_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'doctor_comm_linear_score' AS column_a, 'quietness_linear_score' AS column_b,
           count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN quietness_linear_score IS NOT NULL THEN CAST(doctor_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN doctor_comm_linear_score IS NOT NULL THEN CAST(quietness_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(doctor_comm_linear_score AS DOUBLE), CAST(quietness_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'doctor_comm_linear_score' AS column_a, 'discharge_linear_score' AS column_b,
           count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN discharge_linear_score IS NOT NULL THEN CAST(doctor_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN doctor_comm_linear_score IS NOT NULL THEN CAST(discharge_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(doctor_comm_linear_score AS DOUBLE), CAST(discharge_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'doctor_comm_linear_score' AS column_a, 'overall_rating_linear_score' AS column_b,
           count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN overall_rating_linear_score IS NOT NULL THEN CAST(doctor_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN doctor_comm_linear_score IS NOT NULL THEN CAST(overall_rating_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(doctor_comm_linear_score AS DOUBLE), CAST(overall_rating_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'doctor_comm_linear_score' AS column_a, 'recommend_linear_score' AS column_b,
           count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE doctor_comm_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN recommend_linear_score IS NOT NULL THEN CAST(doctor_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN doctor_comm_linear_score IS NOT NULL THEN CAST(recommend_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(doctor_comm_linear_score AS DOUBLE), CAST(recommend_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'staff_responsive_linear_score' AS column_a, 'med_comm_linear_score' AS column_b,
           count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND med_comm_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND med_comm_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN med_comm_linear_score IS NOT NULL THEN CAST(staff_responsive_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN staff_responsive_linear_score IS NOT NULL THEN CAST(med_comm_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(staff_responsive_linear_score AS DOUBLE), CAST(med_comm_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'staff_responsive_linear_score' AS column_a, 'cleanliness_linear_score' AS column_b,
           count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND cleanliness_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND cleanliness_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN cleanliness_linear_score IS NOT NULL THEN CAST(staff_responsive_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN staff_responsive_linear_score IS NOT NULL THEN CAST(cleanliness_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(staff_responsive_linear_score AS DOUBLE), CAST(cleanliness_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'staff_responsive_linear_score' AS column_a, 'quietness_linear_score' AS column_b,
           count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN quietness_linear_score IS NOT NULL THEN CAST(staff_responsive_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN staff_responsive_linear_score IS NOT NULL THEN CAST(quietness_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(staff_responsive_linear_score AS DOUBLE), CAST(quietness_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'staff_responsive_linear_score' AS column_a, 'discharge_linear_score' AS column_b,
           count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN discharge_linear_score IS NOT NULL THEN CAST(staff_responsive_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN staff_responsive_linear_score IS NOT NULL THEN CAST(discharge_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(staff_responsive_linear_score AS DOUBLE), CAST(discharge_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'staff_responsive_linear_score' AS column_a, 'overall_rating_linear_score' AS column_b,
           count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN overall_rating_linear_score IS NOT NULL THEN CAST(staff_responsive_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN staff_responsive_linear_score IS NOT NULL THEN CAST(overall_rating_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(staff_responsive_linear_score AS DOUBLE), CAST(overall_rating_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'staff_responsive_linear_score' AS column_a, 'recommend_linear_score' AS column_b,
           count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE staff_responsive_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN recommend_linear_score IS NOT NULL THEN CAST(staff_responsive_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN staff_responsive_linear_score IS NOT NULL THEN CAST(recommend_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(staff_responsive_linear_score AS DOUBLE), CAST(recommend_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'med_comm_linear_score' AS column_a, 'cleanliness_linear_score' AS column_b,
           count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND cleanliness_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND cleanliness_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN cleanliness_linear_score IS NOT NULL THEN CAST(med_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN med_comm_linear_score IS NOT NULL THEN CAST(cleanliness_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(med_comm_linear_score AS DOUBLE), CAST(cleanliness_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'med_comm_linear_score' AS column_a, 'quietness_linear_score' AS column_b,
           count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN quietness_linear_score IS NOT NULL THEN CAST(med_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN med_comm_linear_score IS NOT NULL THEN CAST(quietness_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(med_comm_linear_score AS DOUBLE), CAST(quietness_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'med_comm_linear_score' AS column_a, 'discharge_linear_score' AS column_b,
           count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN discharge_linear_score IS NOT NULL THEN CAST(med_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN med_comm_linear_score IS NOT NULL THEN CAST(discharge_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(med_comm_linear_score AS DOUBLE), CAST(discharge_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'med_comm_linear_score' AS column_a, 'overall_rating_linear_score' AS column_b,
           count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN overall_rating_linear_score IS NOT NULL THEN CAST(med_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN med_comm_linear_score IS NOT NULL THEN CAST(overall_rating_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(med_comm_linear_score AS DOUBLE), CAST(overall_rating_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'med_comm_linear_score' AS column_a, 'recommend_linear_score' AS column_b,
           count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE med_comm_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN recommend_linear_score IS NOT NULL THEN CAST(med_comm_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN med_comm_linear_score IS NOT NULL THEN CAST(recommend_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(med_comm_linear_score AS DOUBLE), CAST(recommend_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'cleanliness_linear_score' AS column_a, 'quietness_linear_score' AS column_b,
           count(*) FILTER (WHERE cleanliness_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE cleanliness_linear_score IS NOT NULL AND quietness_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN quietness_linear_score IS NOT NULL THEN CAST(cleanliness_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN cleanliness_linear_score IS NOT NULL THEN CAST(quietness_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(cleanliness_linear_score AS DOUBLE), CAST(quietness_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'cleanliness_linear_score' AS column_a, 'discharge_linear_score' AS column_b,
           count(*) FILTER (WHERE cleanliness_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE cleanliness_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN discharge_linear_score IS NOT NULL THEN CAST(cleanliness_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN cleanliness_linear_score IS NOT NULL THEN CAST(discharge_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(cleanliness_linear_score AS DOUBLE), CAST(discharge_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'cleanliness_linear_score' AS column_a, 'overall_rating_linear_score' AS column_b,
           count(*) FILTER (WHERE cleanliness_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE cleanliness_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN overall_rating_linear_score IS NOT NULL THEN CAST(cleanliness_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN cleanliness_linear_score IS NOT NULL THEN CAST(overall_rating_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(cleanliness_linear_score AS DOUBLE), CAST(overall_rating_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'cleanliness_linear_score' AS column_a, 'recommend_linear_score' AS column_b,
           count(*) FILTER (WHERE cleanliness_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE cleanliness_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN recommend_linear_score IS NOT NULL THEN CAST(cleanliness_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN cleanliness_linear_score IS NOT NULL THEN CAST(recommend_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(cleanliness_linear_score AS DOUBLE), CAST(recommend_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'quietness_linear_score' AS column_a, 'discharge_linear_score' AS column_b,
           count(*) FILTER (WHERE quietness_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE quietness_linear_score IS NOT NULL AND discharge_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN discharge_linear_score IS NOT NULL THEN CAST(quietness_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN quietness_linear_score IS NOT NULL THEN CAST(discharge_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(quietness_linear_score AS DOUBLE), CAST(discharge_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'quietness_linear_score' AS column_a, 'overall_rating_linear_score' AS column_b,
           count(*) FILTER (WHERE quietness_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE quietness_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN overall_rating_linear_score IS NOT NULL THEN CAST(quietness_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN quietness_linear_score IS NOT NULL THEN CAST(overall_rating_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(quietness_linear_score AS DOUBLE), CAST(overall_rating_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'quietness_linear_score' AS column_a, 'recommend_linear_score' AS column_b,
           count(*) FILTER (WHERE quietness_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE quietness_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN recommend_linear_score IS NOT NULL THEN CAST(quietness_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN quietness_linear_score IS NOT NULL THEN CAST(recommend_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(quietness_linear_score AS DOUBLE), CAST(recommend_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'discharge_linear_score' AS column_a, 'overall_rating_linear_score' AS column_b,
           count(*) FILTER (WHERE discharge_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE discharge_linear_score IS NOT NULL AND overall_rating_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN overall_rating_linear_score IS NOT NULL THEN CAST(discharge_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN discharge_linear_score IS NOT NULL THEN CAST(overall_rating_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(discharge_linear_score AS DOUBLE), CAST(overall_rating_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'discharge_linear_score' AS column_a, 'recommend_linear_score' AS column_b,
           count(*) FILTER (WHERE discharge_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE discharge_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN recommend_linear_score IS NOT NULL THEN CAST(discharge_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN discharge_linear_score IS NOT NULL THEN CAST(recommend_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(discharge_linear_score AS DOUBLE), CAST(recommend_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
    UNION ALL
    SELECT 'overall_rating_linear_score' AS column_a, 'recommend_linear_score' AS column_b,
           count(*) FILTER (WHERE overall_rating_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) AS n,
           CASE WHEN count(*) FILTER (WHERE overall_rating_linear_score IS NOT NULL AND recommend_linear_score IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN recommend_linear_score IS NOT NULL THEN CAST(overall_rating_linear_score AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN overall_rating_linear_score IS NOT NULL THEN CAST(recommend_linear_score AS DOUBLE) END) > 0
                THEN corr(CAST(overall_rating_linear_score AS DOUBLE), CAST(recommend_linear_score AS DOUBLE)) END AS corr
    FROM survey_results_fact
) p
