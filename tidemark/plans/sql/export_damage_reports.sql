SELECT report_id, address, city, zip_code AS zip, no_electricity, basement_flooded, roof_damaged, insurance, r.bin,
    latitude, longitude, received_at AS time_updated, footprint_id, f.bin AS bin_1, building_name, built_year,
    IF(isfinite(roof_height_ft::TEXT::DOUBLE), roof_height_ft, NULL) AS roof_height_ft,
    IF(isfinite(ground_elev_ft::TEXT::DOUBLE), ground_elev_ft, NULL) AS ground_elev_ft,
    edited_at, geom.type AS geom_type, len(flatten(flatten(geom.coordinates)))::INT AS n_positions
FROM valid_reports r
LEFT JOIN building_footprints f USING (bin)
