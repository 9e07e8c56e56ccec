SELECT report_id, first(report_id) OVER copies AS original_id, batch_id = first(batch_id) OVER copies AS same_batch,
    count(*) OVER copies AS n_copies
FROM valid_reports
WINDOW copies AS (
    PARTITION BY reported_at, address, city, zip_code, no_electricity, basement_flooded, roof_damaged, insurance,
        bin, latitude, longitude
    ORDER BY received_at, report_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY report_id <> original_id
