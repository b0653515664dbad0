-- NULL-safe surrogate key of each latest hospital row.
SELECT facility_id,
       md5(coalesce(facility_id, 'NULL') || '|' || coalesce(facility_name, 'NULL') || '|' ||
           coalesce(address, 'NULL') || '|' || coalesce(city, 'NULL') || '|' || coalesce(state, 'NULL') || '|' ||
           coalesce(zip_code, 'NULL') || '|' || coalesce(county_parish, 'NULL') || '|' ||
           coalesce(telephone_number, 'NULL')) AS surrogate_key
FROM staging_hospitals
