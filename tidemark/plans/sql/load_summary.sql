SELECT *, sum(valid_rows) OVER loads::BIGINT AS total_valid, sum(invalid_rows) OVER loads::BIGINT AS total_invalid
FROM (
    SELECT batch_id, min(received_at) AS time_updated, count(*) FILTER (is_valid) AS valid_rows,
        count(*) FILTER (NOT is_valid) AS invalid_rows, count(*) FILTER (is_valid IS NULL) AS unknown_rows
    FROM judged_reports
    GROUP BY batch_id
)
WINDOW loads AS (ORDER BY time_updated, batch_id)
