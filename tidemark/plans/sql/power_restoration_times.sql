WITH changes AS (
    SELECT * FROM valid_reports
    WHERE reported_at IS NOT NULL AND no_electricity IS NOT NULL AND bin <> '3000000'
    QUALIFY no_electricity <> lag(no_electricity, 1, false) OVER (PARTITION BY bin ORDER BY reported_at, report_id)
), outages AS (
    SELECT zip_code,
        epoch(lead(reported_at) OVER (PARTITION BY bin ORDER BY reported_at, report_id) - reported_at) / 3600
        AS hours
    FROM changes
    QUALIFY no_electricity
)
SELECT zip_code, count(*) AS n_outages, count(*) - count(hours) AS n_open, median(hours) AS median_hours,
    max(hours) AS max_hours
FROM outages
GROUP BY zip_code
