-- Each latest response with the hospital version valid at its load instant.
WITH cand AS (
    SELECT r.facility_id, r.survey_measure_id, r._loaded_at, h.hospital_version_key, h.facility_name,
           row_number() OVER (PARTITION BY r.facility_id, r.survey_measure_id
                              ORDER BY h.valid_from DESC NULLS LAST, h.hospital_version_key DESC NULLS LAST) AS rn
    FROM staging_survey_responses r
    LEFT JOIN hospital_history_scd2 h
      ON h.facility_id = r.facility_id AND h.valid_from <= r._loaded_at AND r._loaded_at < h.valid_to
    WHERE r.facility_id IS NOT NULL AND r._loaded_at IS NOT NULL
)
SELECT facility_id, survey_measure_id, _loaded_at, hospital_version_key, facility_name FROM cand WHERE rn = 1
