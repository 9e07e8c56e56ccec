SELECT address, address_key,
    nullif(regexp_extract(address_key, '^[0-9][^ ]*'), '') AS house_number,
    nullif(regexp_replace(address_key, '^[0-9][^ ]* ?', ''), '') AS street
FROM (
    SELECT address, nullif(regexp_replace(words, '[^ ]*$', '') || CASE regexp_extract(words, '[^ ]*$')
        WHEN 'ST' THEN 'STREET' WHEN 'AVE' THEN 'AVENUE' WHEN 'RD' THEN 'ROAD' WHEN 'PL' THEN 'PLACE'
        WHEN 'LN' THEN 'LANE' WHEN 'BLVD' THEN 'BOULEVARD' ELSE regexp_extract(words, '[^ ]*$') END, '') AS address_key
    FROM (
        SELECT address,
            trim(regexp_replace(replace(split_part(upper(address), ',', 1), '.', ''),
                '[\p{Z}\t-\r\x85]+', ' ', 'g'), ' ')
                AS words
        FROM (SELECT address FROM damage_reports UNION SELECT house_number || ' ' || street FROM address_points)
        WHERE address IS NOT NULL
    )
)
