SELECT bin, count(*) AS total_reports, count(*) FILTER (no_electricity) AS power_outages,
    count(*) FILTER (basement_flooded) AS flooded_basements, count(*) FILTER (roof_damaged) AS roof_damage,
    count(*) FILTER (insurance) AS with_insurance
FROM valid_reports
GROUP BY bin
