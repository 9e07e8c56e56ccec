SELECT unnest(['storm_damage', 'storm_damage_invalid']) AS table_name,
    'address,city,zip,no_electricity,basement_flooded,roof_damaged,insurance,bin,latitude,longitude,time_updated'
        AS column_names,
    0::BIGINT AS row_count
UNION ALL
SELECT 'building_footprints', 'footprint_id,bin,building_name,built_year,roof_height_ft,ground_elev_ft,edited_at,geom',
    count(*)
FROM building_footprints
UNION ALL
SELECT 'community_districts', 'district_id,district_code,borough,geom', count(*)
FROM community_districts
