SELECT footprint_id, bin, coalesce(len(flatten(flatten(geom.coordinates))), 0)::INT AS n_positions
FROM building_footprints
ORDER BY footprint_id
LIMIT 150
