WITH RECURSIVE mentions AS (
    SELECT bin, (zip_code, address_key) AS place, count(*) AS n
    FROM damage_reports
    JOIN address_keys USING (address)
    WHERE report_id IN (SELECT report_id FROM valid_reports) AND bin <> '3000000' AND address_key IS NOT NULL
    GROUP BY ALL
), reachable AS (
    SELECT bin, bin AS origin FROM mentions
    UNION
    SELECT b.bin, origin FROM reachable r JOIN mentions a ON a.bin = r.bin JOIN mentions b ON a.place = b.place
    WHERE origin < b.bin
), members AS (
    SELECT bin, min(origin) AS group_bin FROM reachable GROUP BY bin
)
SELECT *
FROM members
JOIN (
    SELECT group_bin, count(DISTINCT bin) AS n_bins, count(DISTINCT place) AS n_places, sum(n)::BIGINT AS n_reports
    FROM members JOIN mentions USING (bin)
    GROUP BY group_bin
) USING (group_bin)
