SELECT footprint_id, year_ok AND height_ok AND identified AND drawn AS is_valid,
    concat_ws(',', IF(NOT year_ok, 'year', NULL), IF(NOT height_ok, 'height', NULL),
        IF(identified, NULL, 'identified'), IF(drawn, NULL, 'drawn')) AS failed_rules
FROM (
    SELECT footprint_id, built_year BETWEEN 1600 AND 2024 AS year_ok,
        roof_height_ft > 0 AND roof_height_ft <= 2000 AS height_ok,
        coalesce(bin, building_name) IS NOT NULL AS identified, geom IS NOT NULL AS drawn
    FROM building_footprints
)
