SELECT bin,
    last(no_electricity ORDER BY event_at, report_id) FILTER (no_electricity IS NOT NULL) AS no_electricity,
    last(basement_flooded ORDER BY event_at, report_id) FILTER (basement_flooded IS NOT NULL) AS basement_flooded,
    last(roof_damaged ORDER BY event_at, report_id) FILTER (roof_damaged IS NOT NULL) AS roof_damaged,
    last(insurance ORDER BY event_at, report_id) FILTER (insurance IS NOT NULL) AS insurance,
    last(report_id ORDER BY event_at, report_id) AS last_report_id, max(event_at) AS last_event_at,
        count(*) AS n_reports
FROM (SELECT *, coalesce(reported_at, received_at) AS event_at FROM valid_reports)
GROUP BY bin
