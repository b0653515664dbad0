-- Mean linear score of each domain per survey period, from the best row per facility, measure and period.
WITH rows AS (
    SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(start_date, '%m/%d/%Y') AS DATE) END AS st FROM survey_landing
    WHERE facility_id IS NOT NULL AND survey_measure_id IN ('H_COMP_1_LINEAR_SCORE', 'H_COMP_2_LINEAR_SCORE', 'H_COMP_5_LINEAR_SCORE', 'H_COMP_6_LINEAR_SCORE', 'H_CLEAN_LINEAR_SCORE', 'H_QUIET_LINEAR_SCORE', 'H_COMP_7_LINEAR_SCORE', 'H_HSP_RATING_LINEAR_SCORE', 'H_RECMND_LINEAR_SCORE')
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY facility_id, survey_measure_id, st ORDER BY _loaded_at DESC NULLS LAST, facility_name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, county_parish DESC NULLS LAST, telephone_number DESC NULLS LAST, survey_question DESC NULLS LAST, survey_answer_desc DESC NULLS LAST, star_rating DESC NULLS LAST, star_rating_footnote DESC NULLS LAST, answer_percent DESC NULLS LAST, answer_percent_footnote DESC NULLS LAST, linear_mean_value DESC NULLS LAST, completed_surveys DESC NULLS LAST, completed_surveys_fn DESC NULLS LAST, response_rate_pct DESC NULLS LAST, response_rate_pct_fn DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST) AS rn
        FROM rows WHERE st IS NOT NULL
    ) b WHERE rn = 1
), v AS (
    SELECT st AS survey_start_date,
           CASE survey_measure_id
                WHEN 'H_COMP_1_LINEAR_SCORE' THEN 'Nurse Communication'
                WHEN 'H_COMP_2_LINEAR_SCORE' THEN 'Doctor Communication'
                WHEN 'H_COMP_5_LINEAR_SCORE' THEN 'Staff Responsiveness'
                WHEN 'H_COMP_6_LINEAR_SCORE' THEN 'Medicine Communication'
                WHEN 'H_CLEAN_LINEAR_SCORE' THEN 'Cleanliness'
                WHEN 'H_QUIET_LINEAR_SCORE' THEN 'Quietness'
                WHEN 'H_COMP_7_LINEAR_SCORE' THEN 'Discharge Information'
                WHEN 'H_HSP_RATING_LINEAR_SCORE' THEN 'Overall Rating'
                WHEN 'H_RECMND_LINEAR_SCORE' THEN 'Recommendation'
           END AS domain,
           CAST(TRY_CAST(trim(linear_mean_value) AS DECIMAL(5, 2)) AS DOUBLE) AS score
    FROM best
)
SELECT survey_start_date, domain, count(*) AS facilities, avg(score) AS mean_score
FROM v WHERE score IS NOT NULL
GROUP BY 1, 2
