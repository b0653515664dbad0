-- Measure ids with more than one question or answer text, and when they were seen.
WITH many AS (
    SELECT measure_id, count(*) AS texts FROM staging_measures WHERE measure_id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1
)
SELECT m.measure_id, m.texts,
       (SELECT min(_loaded_at) FROM survey_landing l WHERE l.survey_measure_id = m.measure_id) AS first_seen,
       (SELECT max(_loaded_at) FROM survey_landing l WHERE l.survey_measure_id = m.measure_id) AS last_seen
FROM many m
