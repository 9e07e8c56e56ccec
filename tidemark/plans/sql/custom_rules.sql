SELECT address_id, outcomes[1] AND outcomes[2] AND outcomes[3] AND outcomes[4] AND outcomes[5] AS is_valid,
    [name FOR name, i IN ['latitude', 'longitude', 'bin', 'zip_code', 'addressed'] IF outcomes[i] IS NOT TRUE][1]
        AS first_unmet
FROM (
    SELECT address_id, [latitude BETWEEN 40 AND 42 AND NOT isnan(latitude::TEXT::DOUBLE),
        longitude BETWEEN -74.5 AND -72.5 AND NOT isnan(longitude::TEXT::DOUBLE), regexp_full_match(bin, '[0-9]{7,}'),
        regexp_full_match(zip_code, '[0-9]{5}'), coalesce(house_number, street) IS NOT NULL] AS outcomes
    FROM address_points
)
