SELECT *, latitude_ok AND longitude_ok AND address_ok AND bin_ok AND zip_code_ok AND location_ok AS is_valid,
    [latitude_ok, longitude_ok, address_ok, bin_ok, zip_code_ok, location_ok] AS outcomes,
    ['latitude', 'longitude', 'address', 'bin', 'zip_code', 'location'] AS rule_names
FROM (
    SELECT * REPLACE (
            regexp_replace(upper(r.address), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS address,
            regexp_replace(upper(r.city), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS city),
        -- Parquet statistics leave NaN out, and the optimiser trusts them unless the value goes through text.
        latitude BETWEEN 40 AND 42 AND NOT isnan(latitude::TEXT::DOUBLE) AS latitude_ok,
        longitude BETWEEN -74.5 AND -72.5 AND NOT isnan(longitude::TEXT::DOUBLE) AS longitude_ok,
        regexp_matches(r.address, '\P{Zs}') AS address_ok,
        regexp_full_match(bin, '[0-9]{7,}') AS bin_ok,
        regexp_full_match(zip_code, '[0-9]{5}') AS zip_code_ok,
        (starts_with(zip_code, '100') AND NOT (latitude_ok AND longitude_ok
            AND latitude BETWEEN 40.6 AND 40.9 AND longitude BETWEEN -74.1 AND -73.9)) IS NOT TRUE AS location_ok
    FROM damage_reports r
)
