SELECT window_start, zip_code, count(*) FILTER (on_time) AS total_reports,
    count(*) FILTER (on_time AND no_electricity) AS power_outages,
    count(*) FILTER (on_time AND basement_flooded) AS flooded_basements,
    count(*) FILTER (on_time AND roof_damaged) AS roof_damage, count(*) FILTER (NOT on_time) AS n_late
FROM (
    SELECT *, received_at <= reported_at + INTERVAL 48 HOURS AS on_time,
        time_bucket(INTERVAL 3 HOURS, reported_at) - to_hours(unnest([0, 3])) AS window_start
    FROM valid_reports
    WHERE reported_at IS NOT NULL
)
GROUP BY window_start, zip_code
