WITH register AS (
    SELECT address_id, zip_code, bin, latitude, longitude, k.*
    FROM address_points p
    JOIN address_keys k ON k.address = p.house_number || ' ' || p.street
    WHERE isfinite(latitude::TEXT::DOUBLE) AND isfinite(longitude::TEXT::DOUBLE)
)
SELECT report_id, count(address_id) OVER (PARTITION BY report_id) AS n_matches, address_id, p.bin AS geocoded_bin,
    CASE WHEN r.latitude BETWEEN 40 AND 42 AND r.longitude BETWEEN -74.5 AND -72.5
            AND isfinite((r.latitude + r.longitude)::TEXT::DOUBLE)
        THEN sqrt(((r.longitude - p.longitude) * 84000) ** 2 + ((r.latitude - p.latitude) * 111000) ** 2)
            END AS offset_m,
    offset_m > 100 AS mismatch
FROM damage_reports r
LEFT JOIN address_keys k USING (address)
LEFT JOIN register p ON p.address_key = k.address_key AND p.zip_code = r.zip_code
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY address_id) = 1
