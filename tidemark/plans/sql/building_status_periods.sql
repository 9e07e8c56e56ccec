WITH states AS (
    SELECT bin, report_id, coalesce(reported_at, received_at) AS event_at,
        [last(no_electricity IGNORE NULLS) OVER in_time, last(basement_flooded IGNORE NULLS) OVER in_time,
            last(roof_damaged IGNORE NULLS) OVER in_time] AS state
    FROM valid_reports
    WINDOW in_time AS (PARTITION BY bin ORDER BY coalesce(reported_at, received_at), report_id)
), changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY bin ORDER BY event_at, report_id) AS is_new
        FROM states
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY bin ORDER BY event_at, report_id) AS period_no FROM changes
)
SELECT bin, period_no, state[1] AS no_electricity, state[2] AS basement_flooded, state[3] AS roof_damaged,
    min(event_at) AS valid_from, lead(min(event_at)) OVER (PARTITION BY bin ORDER BY period_no) AS valid_to,
    count(*) AS n_reports
FROM numbered
GROUP BY bin, period_no, state
