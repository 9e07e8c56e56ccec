SELECT unnest(['storm_damage', 'storm_damage_invalid']) AS table_name,
    unnest([count(*) FILTER (is_valid), count(*) FILTER (is_valid IS NOT TRUE)]) AS rows_before,
    'address,city,zip,no_electricity,basement_flooded,roof_damaged,insurance,bin,latitude,longitude,time_updated'
        AS column_names,
    0::BIGINT AS row_count
FROM judged_reports
