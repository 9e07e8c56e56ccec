SELECT r.*, geom.type AS geom_type, len(flatten(flatten(geom.coordinates)))::INT AS n_positions
FROM valid_reports r
JOIN building_footprints USING (bin)
