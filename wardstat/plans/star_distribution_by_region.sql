-- Hospitals at each overall star level per region and their share of the region.
SELECT region, overall_star_rating, count(*) AS hospitals,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM survey_results_fact
GROUP BY region, overall_star_rating
