-- Attribute changes between consecutive load stamps of each facility.
WITH t AS (
    SELECT * FROM (
        SELECT facility_id, _loaded_at, facility_name, address, city, state, zip_code, county_parish, telephone_number,
               row_number() OVER (PARTITION BY facility_id, _loaded_at ORDER BY facility_name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, county_parish DESC NULLS LAST, telephone_number DESC NULLS LAST) AS rn
        FROM survey_landing WHERE facility_id IS NOT NULL AND _loaded_at IS NOT NULL
    ) x WHERE rn = 1
), p AS (
    SELECT *, lag(_loaded_at) OVER w AS prev_at,
           lag(facility_name) OVER w AS prev_facility_name,
           lag(address) OVER w AS prev_address,
           lag(city) OVER w AS prev_city,
           lag(state) OVER w AS prev_state,
           lag(zip_code) OVER w AS prev_zip_code,
           lag(county_parish) OVER w AS prev_county_parish,
           lag(telephone_number) OVER w AS prev_telephone_number
    FROM t WINDOW w AS (PARTITION BY facility_id ORDER BY _loaded_at)
), c AS (
    SELECT *, concat_ws(',', CASE WHEN facility_name IS DISTINCT FROM prev_facility_name THEN 'facility_name' END,
                     CASE WHEN address IS DISTINCT FROM prev_address THEN 'address' END,
                     CASE WHEN city IS DISTINCT FROM prev_city THEN 'city' END,
                     CASE WHEN state IS DISTINCT FROM prev_state THEN 'state' END,
                     CASE WHEN zip_code IS DISTINCT FROM prev_zip_code THEN 'zip_code' END,
                     CASE WHEN county_parish IS DISTINCT FROM prev_county_parish THEN 'county_parish' END,
                     CASE WHEN telephone_number IS DISTINCT FROM prev_telephone_number THEN 'telephone_number' END) AS changed_columns
    FROM p WHERE prev_at IS NOT NULL
)
SELECT facility_id, _loaded_at AS changed_at, prev_at AS previous_at, changed_columns,
       facility_name, prev_facility_name AS previous_name
FROM c WHERE changed_columns <> ''
