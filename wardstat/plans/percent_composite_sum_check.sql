-- Complete answer-percent groups whose sum is more than 2 away from 100.
SELECT facility_id, 'nurse_comm' AS group_name, CAST(nurse_comm_always_pct + nurse_comm_usually_pct + nurse_comm_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE nurse_comm_always_pct IS NOT NULL AND nurse_comm_usually_pct IS NOT NULL AND nurse_comm_sometimes_never_pct IS NOT NULL AND abs(nurse_comm_always_pct + nurse_comm_usually_pct + nurse_comm_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'nurse_respect' AS group_name, CAST(nurse_respect_always_pct + nurse_respect_usually_pct + nurse_respect_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE nurse_respect_always_pct IS NOT NULL AND nurse_respect_usually_pct IS NOT NULL AND nurse_respect_sometimes_never_pct IS NOT NULL AND abs(nurse_respect_always_pct + nurse_respect_usually_pct + nurse_respect_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'nurse_listen' AS group_name, CAST(nurse_listen_always_pct + nurse_listen_usually_pct + nurse_listen_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE nurse_listen_always_pct IS NOT NULL AND nurse_listen_usually_pct IS NOT NULL AND nurse_listen_sometimes_never_pct IS NOT NULL AND abs(nurse_listen_always_pct + nurse_listen_usually_pct + nurse_listen_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'nurse_explain' AS group_name, CAST(nurse_explain_always_pct + nurse_explain_usually_pct + nurse_explain_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE nurse_explain_always_pct IS NOT NULL AND nurse_explain_usually_pct IS NOT NULL AND nurse_explain_sometimes_never_pct IS NOT NULL AND abs(nurse_explain_always_pct + nurse_explain_usually_pct + nurse_explain_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'doctor_comm' AS group_name, CAST(doctor_comm_always_pct + doctor_comm_usually_pct + doctor_comm_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE doctor_comm_always_pct IS NOT NULL AND doctor_comm_usually_pct IS NOT NULL AND doctor_comm_sometimes_never_pct IS NOT NULL AND abs(doctor_comm_always_pct + doctor_comm_usually_pct + doctor_comm_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'doctor_respect' AS group_name, CAST(doctor_respect_always_pct + doctor_respect_usually_pct + doctor_respect_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE doctor_respect_always_pct IS NOT NULL AND doctor_respect_usually_pct IS NOT NULL AND doctor_respect_sometimes_never_pct IS NOT NULL AND abs(doctor_respect_always_pct + doctor_respect_usually_pct + doctor_respect_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'doctor_listen' AS group_name, CAST(doctor_listen_always_pct + doctor_listen_usually_pct + doctor_listen_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE doctor_listen_always_pct IS NOT NULL AND doctor_listen_usually_pct IS NOT NULL AND doctor_listen_sometimes_never_pct IS NOT NULL AND abs(doctor_listen_always_pct + doctor_listen_usually_pct + doctor_listen_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'doctor_explain' AS group_name, CAST(doctor_explain_always_pct + doctor_explain_usually_pct + doctor_explain_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE doctor_explain_always_pct IS NOT NULL AND doctor_explain_usually_pct IS NOT NULL AND doctor_explain_sometimes_never_pct IS NOT NULL AND abs(doctor_explain_always_pct + doctor_explain_usually_pct + doctor_explain_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'staff_responsive' AS group_name, CAST(staff_responsive_always_pct + staff_responsive_usually_pct + staff_responsive_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE staff_responsive_always_pct IS NOT NULL AND staff_responsive_usually_pct IS NOT NULL AND staff_responsive_sometimes_never_pct IS NOT NULL AND abs(staff_responsive_always_pct + staff_responsive_usually_pct + staff_responsive_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'med_purpose' AS group_name, CAST(med_purpose_always_pct + med_purpose_usually_pct + med_purpose_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE med_purpose_always_pct IS NOT NULL AND med_purpose_usually_pct IS NOT NULL AND med_purpose_sometimes_never_pct IS NOT NULL AND abs(med_purpose_always_pct + med_purpose_usually_pct + med_purpose_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'side_effects' AS group_name, CAST(side_effects_always_pct + side_effects_usually_pct + side_effects_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE side_effects_always_pct IS NOT NULL AND side_effects_usually_pct IS NOT NULL AND side_effects_sometimes_never_pct IS NOT NULL AND abs(side_effects_always_pct + side_effects_usually_pct + side_effects_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'cleanliness' AS group_name, CAST(cleanliness_always_pct + cleanliness_usually_pct + cleanliness_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE cleanliness_always_pct IS NOT NULL AND cleanliness_usually_pct IS NOT NULL AND cleanliness_sometimes_never_pct IS NOT NULL AND abs(cleanliness_always_pct + cleanliness_usually_pct + cleanliness_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'quietness' AS group_name, CAST(quietness_always_pct + quietness_usually_pct + quietness_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE quietness_always_pct IS NOT NULL AND quietness_usually_pct IS NOT NULL AND quietness_sometimes_never_pct IS NOT NULL AND abs(quietness_always_pct + quietness_usually_pct + quietness_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'symptoms' AS group_name, CAST(symptoms_always_pct + symptoms_usually_pct + symptoms_sometimes_never_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE symptoms_always_pct IS NOT NULL AND symptoms_usually_pct IS NOT NULL AND symptoms_sometimes_never_pct IS NOT NULL AND abs(symptoms_always_pct + symptoms_usually_pct + symptoms_sometimes_never_pct - 100) > 2
UNION ALL
SELECT facility_id, 'med_comm' AS group_name, CAST(med_comm_yes_pct + med_comm_no_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE med_comm_yes_pct IS NOT NULL AND med_comm_no_pct IS NOT NULL AND abs(med_comm_yes_pct + med_comm_no_pct - 100) > 2
UNION ALL
SELECT facility_id, 'overall_rating' AS group_name, CAST(overall_rating_9_10_pct + overall_rating_7_8_pct + overall_rating_0_6_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE overall_rating_9_10_pct IS NOT NULL AND overall_rating_7_8_pct IS NOT NULL AND overall_rating_0_6_pct IS NOT NULL AND abs(overall_rating_9_10_pct + overall_rating_7_8_pct + overall_rating_0_6_pct - 100) > 2
UNION ALL
SELECT facility_id, 'recommend' AS group_name, CAST(recommend_definitely_pct + recommend_probably_pct + recommend_no_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE recommend_definitely_pct IS NOT NULL AND recommend_probably_pct IS NOT NULL AND recommend_no_pct IS NOT NULL AND abs(recommend_definitely_pct + recommend_probably_pct + recommend_no_pct - 100) > 2
UNION ALL
SELECT facility_id, 'discharge' AS group_name, CAST(discharge_agree_pct + discharge_disagree_pct AS DECIMAL(8, 2)) AS total
FROM survey_results_fact WHERE discharge_agree_pct IS NOT NULL AND discharge_disagree_pct IS NOT NULL AND abs(discharge_agree_pct + discharge_disagree_pct - 100) > 2
