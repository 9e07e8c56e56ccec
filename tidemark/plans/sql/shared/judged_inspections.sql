SELECT * EXCLUDE (is_readable), CASE
        WHEN NOT is_readable THEN 'findings'
        WHEN regexp_full_match(bin, '[0-9]{7,}') IS NOT TRUE THEN 'bin'
        WHEN inspected_at IS NULL OR inspected_at > time_updated THEN 'time'
        WHEN placard IS NULL OR placard NOT IN ('green', 'yellow', 'red') THEN 'placard'
        WHEN water_depth_in < 0 OR water_depth_in > 240 THEN 'depth'
    END AS reason
FROM (
    SELECT inspection_id, bin, inspected_at, trim(lower(placard), ' ') AS placard,
        IF(json_type(doc, 'no_electricity') = 'BOOLEAN', (doc ->> 'no_electricity') = 'true', NULL) AS no_electricity,
        IF(json_type(doc, 'basement_flooded') = 'BOOLEAN', (doc ->> 'basement_flooded') = 'true', NULL)
            AS basement_flooded,
        IF(json_type(doc, 'roof_damaged') = 'BOOLEAN', (doc ->> 'roof_damaged') = 'true', NULL) AS roof_damaged,
        IF(json_type(doc, 'water_depth_in') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            TRY_CAST(doc ->> 'water_depth_in' AS DOUBLE), NULL) AS water_depth_in,
        received_at AS time_updated,
        (json_type(doc) = 'OBJECT') IS TRUE AS is_readable
    FROM (SELECT DISTINCT *, IF(json_valid(findings), findings, NULL) AS doc FROM inspections)
)
