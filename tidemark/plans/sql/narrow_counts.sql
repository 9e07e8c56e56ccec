SELECT zip_code, count(*)::INT AS total_reports, count(*) FILTER (no_electricity)::INT AS power_outages,
    count(*) FILTER (basement_flooded)::INT AS flooded_basements, count(*) FILTER (roof_damaged)::INT AS roof_damage,
    count(*) FILTER (insurance)::INT AS with_insurance
FROM valid_reports
GROUP BY zip_code
