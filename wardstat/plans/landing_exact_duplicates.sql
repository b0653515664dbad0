-- Landing rows repeated with all 23 columns equal.
SELECT facility_id, survey_measure_id, _loaded_at, count(*) AS copies
FROM survey_landing
GROUP BY facility_id, facility_name, address, city, state, zip_code, county_parish, telephone_number, survey_measure_id, survey_question, survey_answer_desc, star_rating, star_rating_footnote, answer_percent, answer_percent_footnote, linear_mean_value, completed_surveys, completed_surveys_fn, response_rate_pct, response_rate_pct_fn, start_date, end_date, _loaded_at
HAVING count(*) > 1
