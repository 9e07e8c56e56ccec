SELECT inspected_at::DATE AS inspection_date, placard, count(*) AS n_inspections,
    count(*) FILTER (basement_flooded) AS n_flooded, max(water_depth_in) AS max_water_depth_in
FROM judged_inspections
WHERE reason IS NULL
GROUP BY ALL
