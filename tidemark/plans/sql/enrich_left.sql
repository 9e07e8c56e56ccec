SELECT r.*, footprint_id, f.bin AS bin_1, building_name, built_year, roof_height_ft, ground_elev_ft, edited_at,
    geom.type AS geom_type, len(flatten(flatten(geom.coordinates)))::INT AS n_positions
FROM valid_reports r
LEFT JOIN building_footprints f USING (bin)
