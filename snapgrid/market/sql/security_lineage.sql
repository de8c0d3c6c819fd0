WITH RECURSIVE {{snapshots}},
codes AS (SELECT code, max(target_date) AS last_date FROM usable_listings GROUP BY code),
pages AS (SELECT DISTINCT code, quickurl FROM usable_listings WHERE quickurl != ''),
reachable AS (
    SELECT code, code AS relative FROM codes
    UNION
    SELECT r.code, b.code
    FROM reachable r
    JOIN pages a ON a.code = r.relative
    JOIN pages b ON b.quickurl = a.quickurl
)
SELECT r.code, min(c.code) AS lineage_code, count(*) AS lineage_size,
    first(c.code ORDER BY last_date DESC, c.code) AS current_code
FROM reachable r JOIN codes c ON c.code = r.relative
GROUP BY r.code
