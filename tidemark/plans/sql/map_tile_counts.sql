SELECT zoom, floor(2 ** zoom * (longitude + 180) / 360)::INT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
    count(*) AS total_reports, count(*) FILTER (no_electricity) AS power_outages,
    count(*) FILTER (basement_flooded) AS flooded_basements, count(*) FILTER (roof_damaged) AS roof_damage,
    count(DISTINCT bin) AS n_bins
FROM (SELECT *, unnest([8, 10, 12, 14, 16]) AS zoom FROM valid_reports)
GROUP BY ALL
