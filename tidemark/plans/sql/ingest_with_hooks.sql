SELECT report_id, bin, zip_code, latitude, longitude,
    latitude BETWEEN 40 AND 42 AND longitude BETWEEN -74.5 AND -72.5 AND address <> ''
        AND NOT isnan(latitude::TEXT::DOUBLE) AND NOT isnan(longitude::TEXT::DOUBLE)
        AND regexp_full_match(bin, '[0-9]{7,}') AND regexp_full_match(zip_code, '[0-9]{5}')
        AND (starts_with(zip_code, '100')
            AND NOT (latitude BETWEEN 40.6 AND 40.9 AND longitude BETWEEN -74.1 AND -73.9)) IS NOT TRUE AS is_valid,
    is_valid IS TRUE AND repaired AS rescued
FROM repaired_reports
