SELECT footprint_id, bin, building_name, built_year,
    IF(isfinite(roof_height_ft::TEXT::DOUBLE), roof_height_ft, NULL) AS roof_height_ft,
    IF(isfinite(ground_elev_ft::TEXT::DOUBLE), ground_elev_ft, NULL) AS ground_elev_ft,
    edited_at, geom.type AS geom_type, len(flatten(flatten(geom.coordinates)))::INT AS n_positions
FROM building_footprints
