-- The three best hospitals per state by recommendation linear score.
SELECT state, CAST(rank AS INTEGER) AS rank, facility_id, facility_name, recommend_linear_score FROM (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY recommend_linear_score DESC, facility_id ASC) AS rank
    FROM survey_results_fact
    WHERE state IS NOT NULL AND recommend_linear_score IS NOT NULL
) t WHERE rank <= 3
