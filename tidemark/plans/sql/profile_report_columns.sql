SELECT channel, column_name, sum(n)::BIGINT AS n_rows, sum(IF(cell IS NULL, n, 0))::BIGINT AS n_null,
    count(cell) AS n_distinct, max(IF(cell IS NULL, 0, n)) AS top_count
FROM (
    SELECT channel, column_name, cell, count(*) AS n
    FROM (
        SELECT channel, address, city, zip_code, no_electricity::TEXT AS no_electricity,
            basement_flooded::TEXT AS basement_flooded, roof_damaged::TEXT AS roof_damaged,
            insurance::TEXT AS insurance, bin,
            IF(latitude = 0, '0', latitude::TEXT) AS latitude, IF(longitude = 0, '0', longitude::TEXT) AS longitude
        FROM damage_reports
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (channel))))
    GROUP BY ALL
)
GROUP BY ALL
