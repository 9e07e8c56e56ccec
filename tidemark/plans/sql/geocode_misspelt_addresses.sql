WITH register AS (
    SELECT address_id, zip_code, bin, latitude, longitude, k.*
    FROM address_points p
    JOIN address_keys k ON k.address = p.house_number || ' ' || p.street
    WHERE isfinite(latitude::TEXT::DOUBLE) AND isfinite(longitude::TEXT::DOUBLE)
),
-- This engine counts edits in bytes, so each character beyond ASCII is first given an unused one-byte stand-in.
wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(street, '[^[:ascii:]]')) AS letter FROM address_keys)
)
SELECT report_id, address_id, p.bin AS geocoded_bin, p.street,
    levenshtein(translate(k.street, (FROM wide), 'abcdefghijklmnopqrstuvwxyz'),
        translate(p.street, (FROM wide), 'abcdefghijklmnopqrstuvwxyz'))::INT AS edits
FROM damage_reports r
JOIN address_keys k USING (address)
JOIN register p ON p.house_number = k.house_number AND p.zip_code = r.zip_code
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY edits, address_id) = 1 AND edits > 0
