SELECT r.* REPLACE (new_bin AS bin, new_zip AS zip_code,
        IF(swapped, r.longitude, r.latitude) AS latitude, IF(swapped, r.latitude, r.longitude) AS longitude,
        regexp_replace(upper(r.address), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS address,
        regexp_replace(upper(r.city), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS city),
    swapped OR new_bin IS DISTINCT FROM r.bin OR new_zip IS DISTINCT FROM r.zip_code AS repaired
FROM damage_reports r
JOIN (
    SELECT report_id,
        regexp_replace(regexp_replace(bin, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '\.0$', '') AS new_bin,
        regexp_replace(regexp_replace(zip_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
            '^([0-9]{5})-[0-9]{4}$', '\1') AS new_zip,
        (latitude BETWEEN -74.5 AND -72.5 AND longitude BETWEEN 40 AND 42
            AND NOT isnan(longitude::TEXT::DOUBLE)) IS TRUE AS swapped
    FROM damage_reports
) repairs ON r.report_id = repairs.report_id
