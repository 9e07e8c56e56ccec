SELECT report_id, inspection_id, r.bin, placard,
    (epoch_us(inspected_at) - epoch_us(reported_at)) // 1000000 AS wait_seconds
FROM valid_reports r
LEFT JOIN (FROM judged_inspections WHERE reason IS NULL) i
    ON r.bin = i.bin AND inspected_at BETWEEN reported_at AND reported_at + INTERVAL 72 HOURS
WHERE r.roof_damaged AND reported_at IS NOT NULL AND r.bin <> '3000000'
