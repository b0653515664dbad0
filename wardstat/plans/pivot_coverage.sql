-- Filled and missing measure cells per scorecard, and the first missing column.
SELECT facility_id, CAST(filled AS INTEGER) AS filled, CAST(73 - filled AS INTEGER) AS missing, first_missing
FROM (
    SELECT facility_id,
           CAST(overall_star_rating IS NOT NULL AS INTEGER) + CAST(nurse_comm_always_pct IS NOT NULL AS INTEGER) + CAST(nurse_comm_usually_pct IS NOT NULL AS INTEGER) + CAST(nurse_comm_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(nurse_comm_linear_score IS NOT NULL AS INTEGER) + CAST(nurse_comm_star_rating IS NOT NULL AS INTEGER) + CAST(nurse_respect_always_pct IS NOT NULL AS INTEGER) + CAST(nurse_respect_usually_pct IS NOT NULL AS INTEGER) + CAST(nurse_respect_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(nurse_listen_always_pct IS NOT NULL AS INTEGER) + CAST(nurse_listen_usually_pct IS NOT NULL AS INTEGER) + CAST(nurse_listen_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(nurse_explain_always_pct IS NOT NULL AS INTEGER) + CAST(nurse_explain_usually_pct IS NOT NULL AS INTEGER) + CAST(nurse_explain_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(doctor_comm_always_pct IS NOT NULL AS INTEGER) + CAST(doctor_comm_usually_pct IS NOT NULL AS INTEGER) + CAST(doctor_comm_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(doctor_comm_linear_score IS NOT NULL AS INTEGER) + CAST(doctor_comm_star_rating IS NOT NULL AS INTEGER) + CAST(doctor_respect_always_pct IS NOT NULL AS INTEGER) + CAST(doctor_respect_usually_pct IS NOT NULL AS INTEGER) + CAST(doctor_respect_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(doctor_listen_always_pct IS NOT NULL AS INTEGER) + CAST(doctor_listen_usually_pct IS NOT NULL AS INTEGER) + CAST(doctor_listen_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(doctor_explain_always_pct IS NOT NULL AS INTEGER) + CAST(doctor_explain_usually_pct IS NOT NULL AS INTEGER) + CAST(doctor_explain_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(staff_responsive_always_pct IS NOT NULL AS INTEGER) + CAST(staff_responsive_usually_pct IS NOT NULL AS INTEGER) + CAST(staff_responsive_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(staff_responsive_linear_score IS NOT NULL AS INTEGER) + CAST(staff_responsive_star_rating IS NOT NULL AS INTEGER) + CAST(med_comm_yes_pct IS NOT NULL AS INTEGER) + CAST(med_comm_no_pct IS NOT NULL AS INTEGER) + CAST(med_comm_linear_score IS NOT NULL AS INTEGER) + CAST(med_comm_star_rating IS NOT NULL AS INTEGER) + CAST(med_purpose_always_pct IS NOT NULL AS INTEGER) + CAST(med_purpose_usually_pct IS NOT NULL AS INTEGER) + CAST(med_purpose_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(side_effects_always_pct IS NOT NULL AS INTEGER) + CAST(side_effects_usually_pct IS NOT NULL AS INTEGER) + CAST(side_effects_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(cleanliness_always_pct IS NOT NULL AS INTEGER) + CAST(cleanliness_usually_pct IS NOT NULL AS INTEGER) + CAST(cleanliness_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(cleanliness_linear_score IS NOT NULL AS INTEGER) + CAST(cleanliness_star_rating IS NOT NULL AS INTEGER) + CAST(quietness_always_pct IS NOT NULL AS INTEGER) + CAST(quietness_usually_pct IS NOT NULL AS INTEGER) + CAST(quietness_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(quietness_linear_score IS NOT NULL AS INTEGER) + CAST(quietness_star_rating IS NOT NULL AS INTEGER) + CAST(discharge_agree_pct IS NOT NULL AS INTEGER) + CAST(discharge_disagree_pct IS NOT NULL AS INTEGER) + CAST(discharge_strongly_agree_pct IS NOT NULL AS INTEGER) + CAST(discharge_disagree_strongly_pct IS NOT NULL AS INTEGER) + CAST(discharge_linear_score IS NOT NULL AS INTEGER) + CAST(discharge_star_rating IS NOT NULL AS INTEGER) + CAST(symptoms_always_pct IS NOT NULL AS INTEGER) + CAST(symptoms_usually_pct IS NOT NULL AS INTEGER) + CAST(symptoms_sometimes_never_pct IS NOT NULL AS INTEGER) + CAST(overall_rating_9_10_pct IS NOT NULL AS INTEGER) + CAST(overall_rating_7_8_pct IS NOT NULL AS INTEGER) + CAST(overall_rating_0_6_pct IS NOT NULL AS INTEGER) + CAST(overall_rating_linear_score IS NOT NULL AS INTEGER) + CAST(overall_rating_star IS NOT NULL AS INTEGER) + CAST(recommend_definitely_pct IS NOT NULL AS INTEGER) + CAST(recommend_probably_pct IS NOT NULL AS INTEGER) + CAST(recommend_no_pct IS NOT NULL AS INTEGER) + CAST(recommend_linear_score IS NOT NULL AS INTEGER) + CAST(recommend_star_rating IS NOT NULL AS INTEGER) AS filled,
           coalesce(CASE WHEN overall_star_rating IS NULL THEN 'overall_star_rating' END,
                    CASE WHEN nurse_comm_always_pct IS NULL THEN 'nurse_comm_always_pct' END,
                    CASE WHEN nurse_comm_usually_pct IS NULL THEN 'nurse_comm_usually_pct' END,
                    CASE WHEN nurse_comm_sometimes_never_pct IS NULL THEN 'nurse_comm_sometimes_never_pct' END,
                    CASE WHEN nurse_comm_linear_score IS NULL THEN 'nurse_comm_linear_score' END,
                    CASE WHEN nurse_comm_star_rating IS NULL THEN 'nurse_comm_star_rating' END,
                    CASE WHEN nurse_respect_always_pct IS NULL THEN 'nurse_respect_always_pct' END,
                    CASE WHEN nurse_respect_usually_pct IS NULL THEN 'nurse_respect_usually_pct' END,
                    CASE WHEN nurse_respect_sometimes_never_pct IS NULL THEN 'nurse_respect_sometimes_never_pct' END,
                    CASE WHEN nurse_listen_always_pct IS NULL THEN 'nurse_listen_always_pct' END,
                    CASE WHEN nurse_listen_usually_pct IS NULL THEN 'nurse_listen_usually_pct' END,
                    CASE WHEN nurse_listen_sometimes_never_pct IS NULL THEN 'nurse_listen_sometimes_never_pct' END,
                    CASE WHEN nurse_explain_always_pct IS NULL THEN 'nurse_explain_always_pct' END,
                    CASE WHEN nurse_explain_usually_pct IS NULL THEN 'nurse_explain_usually_pct' END,
                    CASE WHEN nurse_explain_sometimes_never_pct IS NULL THEN 'nurse_explain_sometimes_never_pct' END,
                    CASE WHEN doctor_comm_always_pct IS NULL THEN 'doctor_comm_always_pct' END,
                    CASE WHEN doctor_comm_usually_pct IS NULL THEN 'doctor_comm_usually_pct' END,
                    CASE WHEN doctor_comm_sometimes_never_pct IS NULL THEN 'doctor_comm_sometimes_never_pct' END,
                    CASE WHEN doctor_comm_linear_score IS NULL THEN 'doctor_comm_linear_score' END,
                    CASE WHEN doctor_comm_star_rating IS NULL THEN 'doctor_comm_star_rating' END,
                    CASE WHEN doctor_respect_always_pct IS NULL THEN 'doctor_respect_always_pct' END,
                    CASE WHEN doctor_respect_usually_pct IS NULL THEN 'doctor_respect_usually_pct' END,
                    CASE WHEN doctor_respect_sometimes_never_pct IS NULL THEN 'doctor_respect_sometimes_never_pct' END,
                    CASE WHEN doctor_listen_always_pct IS NULL THEN 'doctor_listen_always_pct' END,
                    CASE WHEN doctor_listen_usually_pct IS NULL THEN 'doctor_listen_usually_pct' END,
                    CASE WHEN doctor_listen_sometimes_never_pct IS NULL THEN 'doctor_listen_sometimes_never_pct' END,
                    CASE WHEN doctor_explain_always_pct IS NULL THEN 'doctor_explain_always_pct' END,
                    CASE WHEN doctor_explain_usually_pct IS NULL THEN 'doctor_explain_usually_pct' END,
                    CASE WHEN doctor_explain_sometimes_never_pct IS NULL THEN 'doctor_explain_sometimes_never_pct' END,
                    CASE WHEN staff_responsive_always_pct IS NULL THEN 'staff_responsive_always_pct' END,
                    CASE WHEN staff_responsive_usually_pct IS NULL THEN 'staff_responsive_usually_pct' END,
                    CASE WHEN staff_responsive_sometimes_never_pct IS NULL THEN 'staff_responsive_sometimes_never_pct' END,
                    CASE WHEN staff_responsive_linear_score IS NULL THEN 'staff_responsive_linear_score' END,
                    CASE WHEN staff_responsive_star_rating IS NULL THEN 'staff_responsive_star_rating' END,
                    CASE WHEN med_comm_yes_pct IS NULL THEN 'med_comm_yes_pct' END,
                    CASE WHEN med_comm_no_pct IS NULL THEN 'med_comm_no_pct' END,
                    CASE WHEN med_comm_linear_score IS NULL THEN 'med_comm_linear_score' END,
                    CASE WHEN med_comm_star_rating IS NULL THEN 'med_comm_star_rating' END,
                    CASE WHEN med_purpose_always_pct IS NULL THEN 'med_purpose_always_pct' END,
                    CASE WHEN med_purpose_usually_pct IS NULL THEN 'med_purpose_usually_pct' END,
                    CASE WHEN med_purpose_sometimes_never_pct IS NULL THEN 'med_purpose_sometimes_never_pct' END,
                    CASE WHEN side_effects_always_pct IS NULL THEN 'side_effects_always_pct' END,
                    CASE WHEN side_effects_usually_pct IS NULL THEN 'side_effects_usually_pct' END,
                    CASE WHEN side_effects_sometimes_never_pct IS NULL THEN 'side_effects_sometimes_never_pct' END,
                    CASE WHEN cleanliness_always_pct IS NULL THEN 'cleanliness_always_pct' END,
                    CASE WHEN cleanliness_usually_pct IS NULL THEN 'cleanliness_usually_pct' END,
                    CASE WHEN cleanliness_sometimes_never_pct IS NULL THEN 'cleanliness_sometimes_never_pct' END,
                    CASE WHEN cleanliness_linear_score IS NULL THEN 'cleanliness_linear_score' END,
                    CASE WHEN cleanliness_star_rating IS NULL THEN 'cleanliness_star_rating' END,
                    CASE WHEN quietness_always_pct IS NULL THEN 'quietness_always_pct' END,
                    CASE WHEN quietness_usually_pct IS NULL THEN 'quietness_usually_pct' END,
                    CASE WHEN quietness_sometimes_never_pct IS NULL THEN 'quietness_sometimes_never_pct' END,
                    CASE WHEN quietness_linear_score IS NULL THEN 'quietness_linear_score' END,
                    CASE WHEN quietness_star_rating IS NULL THEN 'quietness_star_rating' END,
                    CASE WHEN discharge_agree_pct IS NULL THEN 'discharge_agree_pct' END,
                    CASE WHEN discharge_disagree_pct IS NULL THEN 'discharge_disagree_pct' END,
                    CASE WHEN discharge_strongly_agree_pct IS NULL THEN 'discharge_strongly_agree_pct' END,
                    CASE WHEN discharge_disagree_strongly_pct IS NULL THEN 'discharge_disagree_strongly_pct' END,
                    CASE WHEN discharge_linear_score IS NULL THEN 'discharge_linear_score' END,
                    CASE WHEN discharge_star_rating IS NULL THEN 'discharge_star_rating' END,
                    CASE WHEN symptoms_always_pct IS NULL THEN 'symptoms_always_pct' END,
                    CASE WHEN symptoms_usually_pct IS NULL THEN 'symptoms_usually_pct' END,
                    CASE WHEN symptoms_sometimes_never_pct IS NULL THEN 'symptoms_sometimes_never_pct' END,
                    CASE WHEN overall_rating_9_10_pct IS NULL THEN 'overall_rating_9_10_pct' END,
                    CASE WHEN overall_rating_7_8_pct IS NULL THEN 'overall_rating_7_8_pct' END,
                    CASE WHEN overall_rating_0_6_pct IS NULL THEN 'overall_rating_0_6_pct' END,
                    CASE WHEN overall_rating_linear_score IS NULL THEN 'overall_rating_linear_score' END,
                    CASE WHEN overall_rating_star IS NULL THEN 'overall_rating_star' END,
                    CASE WHEN recommend_definitely_pct IS NULL THEN 'recommend_definitely_pct' END,
                    CASE WHEN recommend_probably_pct IS NULL THEN 'recommend_probably_pct' END,
                    CASE WHEN recommend_no_pct IS NULL THEN 'recommend_no_pct' END,
                    CASE WHEN recommend_linear_score IS NULL THEN 'recommend_linear_score' END,
                    CASE WHEN recommend_star_rating IS NULL THEN 'recommend_star_rating' END) AS first_missing
    FROM survey_results_fact
) t
