WITH checked AS (
    SELECT channel, [r.no_electricity, r.basement_flooded, r.roof_damaged] AS claims,
        [i.no_electricity, i.basement_flooded, i.roof_damaged] AS findings
    FROM valid_reports r
    JOIN judged_inspections i ON r.bin = i.bin AND inspected_at BETWEEN reported_at AND reported_at + INTERVAL 72 HOURS
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY inspected_at, inspection_id) = 1
)
SELECT channel, flag, count(*) FILTER (claimed AND seen) AS both_true, count(*) FILTER (claimed > seen) AS report_only,
    count(*) FILTER (claimed < seen) AS inspection_only, count(*) FILTER (NOT (claimed OR seen)) AS both_false
FROM (
    SELECT channel, unnest(['no_electricity', 'basement_flooded', 'roof_damaged']) AS flag,
        unnest(claims) AS claimed, unnest(findings) AS seen
    FROM checked
)
WHERE claimed IS NOT NULL AND seen IS NOT NULL
GROUP BY channel, flag
