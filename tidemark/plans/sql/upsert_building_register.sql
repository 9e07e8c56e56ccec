SELECT bin, batch_id, count(*) AS n_reports, max(received_at) AS time_updated,
    bool_or(no_electricity) AS no_electricity, bool_or(basement_flooded) AS basement_flooded,
    bool_or(roof_damaged) AS roof_damaged, bool_or(insurance) AS insurance
FROM valid_reports
GROUP BY bin, batch_id
