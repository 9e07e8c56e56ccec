WITH gaps AS (
    SELECT *, reported_at - lag(reported_at) OVER (PARTITION BY bin ORDER BY reported_at) > INTERVAL 2 HOURS AS is_break
    FROM valid_reports
    WHERE reported_at IS NOT NULL
)
SELECT bin, min(reported_at) AS first_at, max(reported_at) AS last_at, count(*) AS n_reports,
    count(*) FILTER (no_electricity OR basement_flooded OR roof_damaged) AS n_damage_reports
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY bin ORDER BY reported_at) AS burst FROM gaps)
GROUP BY bin, burst
HAVING count(*) >= 3
