-- Scorecards whose overall star rating lies outside 1..5.
SELECT facility_id, overall_star_rating FROM survey_results_fact
WHERE overall_star_rating IS NOT NULL AND (overall_star_rating < 1 OR overall_star_rating > 5)
