-- The state lookup, unchanged.
SELECT state, state_name, region FROM state_regions
