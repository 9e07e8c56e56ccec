SELECT batch_id, min(batch_id) OVER (PARTITION BY content) AS kept_batch_id, n_reports,
    IF(batch_id = kept_batch_id, n_valid, 0) AS n_stored
FROM (
    SELECT batch_id, count(*) AS n_reports,
        count(*) FILTER (report_id IN (SELECT report_id FROM valid_reports)) AS n_valid,
        list_sort(list(json_array(reported_at, address, city, zip_code, no_electricity, basement_flooded, roof_damaged,
            insurance, bin, latitude, longitude)::TEXT)) AS content
    FROM damage_reports
    GROUP BY batch_id
)
