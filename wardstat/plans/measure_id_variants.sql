-- Raw measure ids that equal a pivot id only after trimming and upper-casing.
SELECT survey_measure_id AS raw_id,
       any_value(upper(regexp_replace(survey_measure_id, '^\s+|\s+$', '', 'g'))) AS canonical_id,
       count(*) AS rows,
       count(DISTINCT facility_id) AS facilities
FROM survey_landing
WHERE survey_measure_id IS NOT NULL
  AND survey_measure_id NOT IN ('H_STAR_RATING', 'H_COMP_1_A_P', 'H_COMP_1_U_P', 'H_COMP_1_SN_P', 'H_COMP_1_LINEAR_SCORE', 'H_COMP_1_STAR_RATING', 'H_NURSE_RESPECT_A_P', 'H_NURSE_RESPECT_U_P', 'H_NURSE_RESPECT_SN_P', 'H_NURSE_LISTEN_A_P', 'H_NURSE_LISTEN_U_P', 'H_NURSE_LISTEN_SN_P', 'H_NURSE_EXPLAIN_A_P', 'H_NURSE_EXPLAIN_U_P', 'H_NURSE_EXPLAIN_SN_P', 'H_COMP_2_A_P', 'H_COMP_2_U_P', 'H_COMP_2_SN_P', 'H_COMP_2_LINEAR_SCORE', 'H_COMP_2_STAR_RATING', 'H_DOCTOR_RESPECT_A_P', 'H_DOCTOR_RESPECT_U_P', 'H_DOCTOR_RESPECT_SN_P', 'H_DOCTOR_LISTEN_A_P', 'H_DOCTOR_LISTEN_U_P', 'H_DOCTOR_LISTEN_SN_P', 'H_DOCTOR_EXPLAIN_A_P', 'H_DOCTOR_EXPLAIN_U_P', 'H_DOCTOR_EXPLAIN_SN_P', 'H_COMP_5_A_P', 'H_COMP_5_U_P', 'H_COMP_5_SN_P', 'H_COMP_5_LINEAR_SCORE', 'H_COMP_5_STAR_RATING', 'H_COMP_6_Y_P', 'H_COMP_6_N_P', 'H_COMP_6_LINEAR_SCORE', 'H_COMP_6_STAR_RATING', 'H_MED_FOR_A_P', 'H_MED_FOR_U_P', 'H_MED_FOR_SN_P', 'H_SIDE_EFFECTS_A_P', 'H_SIDE_EFFECTS_U_P', 'H_SIDE_EFFECTS_SN_P', 'H_CLEAN_HSP_A_P', 'H_CLEAN_HSP_U_P', 'H_CLEAN_HSP_SN_P', 'H_CLEAN_LINEAR_SCORE', 'H_CLEAN_STAR_RATING', 'H_QUIET_HSP_A_P', 'H_QUIET_HSP_U_P', 'H_QUIET_HSP_SN_P', 'H_QUIET_LINEAR_SCORE', 'H_QUIET_STAR_RATING', 'H_DISCH_A_P', 'H_DISCH_SN_P', 'H_COMP_7_SA', 'H_COMP_7_D_SD', 'H_COMP_7_LINEAR_SCORE', 'H_COMP_7_STAR_RATING', 'H_SYMPTOMS_A_P', 'H_SYMPTOMS_U_P', 'H_SYMPTOMS_SN_P', 'H_HSP_RATING_9_10', 'H_HSP_RATING_7_8', 'H_HSP_RATING_0_6', 'H_HSP_RATING_LINEAR_SCORE', 'H_HSP_RATING_STAR_RATING', 'H_RECMND_DY', 'H_RECMND_PY', 'H_RECMND_DN', 'H_RECMND_LINEAR_SCORE', 'H_RECMND_STAR_RATING')
  AND upper(regexp_replace(survey_measure_id, '^\s+|\s+$', '', 'g')) IN ('H_STAR_RATING', 'H_COMP_1_A_P', 'H_COMP_1_U_P', 'H_COMP_1_SN_P', 'H_COMP_1_LINEAR_SCORE', 'H_COMP_1_STAR_RATING', 'H_NURSE_RESPECT_A_P', 'H_NURSE_RESPECT_U_P', 'H_NURSE_RESPECT_SN_P', 'H_NURSE_LISTEN_A_P', 'H_NURSE_LISTEN_U_P', 'H_NURSE_LISTEN_SN_P', 'H_NURSE_EXPLAIN_A_P', 'H_NURSE_EXPLAIN_U_P', 'H_NURSE_EXPLAIN_SN_P', 'H_COMP_2_A_P', 'H_COMP_2_U_P', 'H_COMP_2_SN_P', 'H_COMP_2_LINEAR_SCORE', 'H_COMP_2_STAR_RATING', 'H_DOCTOR_RESPECT_A_P', 'H_DOCTOR_RESPECT_U_P', 'H_DOCTOR_RESPECT_SN_P', 'H_DOCTOR_LISTEN_A_P', 'H_DOCTOR_LISTEN_U_P', 'H_DOCTOR_LISTEN_SN_P', 'H_DOCTOR_EXPLAIN_A_P', 'H_DOCTOR_EXPLAIN_U_P', 'H_DOCTOR_EXPLAIN_SN_P', 'H_COMP_5_A_P', 'H_COMP_5_U_P', 'H_COMP_5_SN_P', 'H_COMP_5_LINEAR_SCORE', 'H_COMP_5_STAR_RATING', 'H_COMP_6_Y_P', 'H_COMP_6_N_P', 'H_COMP_6_LINEAR_SCORE', 'H_COMP_6_STAR_RATING', 'H_MED_FOR_A_P', 'H_MED_FOR_U_P', 'H_MED_FOR_SN_P', 'H_SIDE_EFFECTS_A_P', 'H_SIDE_EFFECTS_U_P', 'H_SIDE_EFFECTS_SN_P', 'H_CLEAN_HSP_A_P', 'H_CLEAN_HSP_U_P', 'H_CLEAN_HSP_SN_P', 'H_CLEAN_LINEAR_SCORE', 'H_CLEAN_STAR_RATING', 'H_QUIET_HSP_A_P', 'H_QUIET_HSP_U_P', 'H_QUIET_HSP_SN_P', 'H_QUIET_LINEAR_SCORE', 'H_QUIET_STAR_RATING', 'H_DISCH_A_P', 'H_DISCH_SN_P', 'H_COMP_7_SA', 'H_COMP_7_D_SD', 'H_COMP_7_LINEAR_SCORE', 'H_COMP_7_STAR_RATING', 'H_SYMPTOMS_A_P', 'H_SYMPTOMS_U_P', 'H_SYMPTOMS_SN_P', 'H_HSP_RATING_9_10', 'H_HSP_RATING_7_8', 'H_HSP_RATING_0_6', 'H_HSP_RATING_LINEAR_SCORE', 'H_HSP_RATING_STAR_RATING', 'H_RECMND_DY', 'H_RECMND_PY', 'H_RECMND_DN', 'H_RECMND_LINEAR_SCORE', 'H_RECMND_STAR_RATING')
GROUP BY survey_measure_id
