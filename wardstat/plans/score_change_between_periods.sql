-- Change of each linear score between the two most recent survey periods.
WITH rows AS (
    SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(start_date, '%m/%d/%Y') AS DATE) END AS st FROM survey_landing
    WHERE facility_id IS NOT NULL AND suffix(survey_measure_id, 'LINEAR_SCORE')
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY facility_id, survey_measure_id, st ORDER BY _loaded_at DESC NULLS LAST, facility_name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, county_parish DESC NULLS LAST, telephone_number DESC NULLS LAST, survey_question DESC NULLS LAST, survey_answer_desc DESC NULLS LAST, star_rating DESC NULLS LAST, star_rating_footnote DESC NULLS LAST, answer_percent DESC NULLS LAST, answer_percent_footnote DESC NULLS LAST, linear_mean_value DESC NULLS LAST, completed_surveys DESC NULLS LAST, completed_surveys_fn DESC NULLS LAST, response_rate_pct DESC NULLS LAST, response_rate_pct_fn DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST) AS rn
        FROM rows WHERE st IS NOT NULL
    ) b WHERE rn = 1
), ranked AS (
    SELECT facility_id, survey_measure_id, st, TRY_CAST(trim(linear_mean_value) AS DECIMAL(5, 2)) AS v,
           row_number() OVER (PARTITION BY facility_id, survey_measure_id ORDER BY st DESC) AS pos
    FROM best
), pairs AS (
    SELECT a.facility_id, a.survey_measure_id, a.st AS latest_start, b.st AS previous_start,
           a.v AS latest_value, b.v AS previous_value
    FROM ranked a JOIN ranked b
      ON a.facility_id = b.facility_id AND a.survey_measure_id = b.survey_measure_id AND a.pos = 1 AND b.pos = 2
)
SELECT facility_id, survey_measure_id, latest_start, previous_start, latest_value, previous_value,
       CAST(latest_value - previous_value AS DECIMAL(6, 2)) AS change
FROM pairs
