SELECT * EXCLUDE (geom), geom.type AS geom_type, len(flatten(flatten(geom.coordinates)))::INT AS n_positions
FROM building_footprints
ORDER BY footprint_id
LIMIT 100000000
