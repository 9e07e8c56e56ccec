WITH boxes AS (
    SELECT is_window, id, min(p[1]) AS west, min(p[2]) AS south, max(p[1]) AS east, max(p[2]) AS north
    FROM (
        SELECT true AS is_window, extent_id AS id, unnest(flatten(flatten(geom.coordinates))) AS p FROM flood_extents
        UNION ALL
        SELECT false, footprint_id, unnest(flatten(flatten(geom.coordinates))) FROM building_footprints
    )
    GROUP BY ALL
)
SELECT w.id AS extent_id, count(f.id) AS n_meeting,
    count(*) FILTER (w.west <= f.west AND f.east <= w.east AND w.south <= f.south AND f.north <= w.north) AS n_inside,
    min(f.id) AS first_footprint_id
FROM (FROM boxes WHERE is_window) w
LEFT JOIN (FROM boxes WHERE NOT is_window) f
    ON f.west <= w.east AND w.west <= f.east AND f.south <= w.north AND w.south <= f.north
GROUP BY w.id
