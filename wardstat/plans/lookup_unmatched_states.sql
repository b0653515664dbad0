-- States of latest hospital rows that the lookup does not know.
SELECT state, count(*) AS hospitals, min(facility_id) AS sample_facility
FROM staging_hospitals h
WHERE NOT EXISTS (SELECT 1 FROM state_regions s WHERE s.state = h.state)
GROUP BY state
