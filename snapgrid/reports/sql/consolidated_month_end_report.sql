WITH {{snapshots}},
month_ends AS (
    SELECT max(target_date) AS target_date
    FROM usable_listings
    GROUP BY date_trunc('month', target_date)
),
selected AS (FROM usable_listings SEMI JOIN month_ends USING (target_date)),
{{long}},
{{long_text}},
{{urls}},
cells AS (
    SELECT target_date, code, max(COLUMNS(* EXCLUDE (target_date, code)))
    FROM known_long
    GROUP BY ALL
),
securities AS (
    SELECT code,
        first(name ORDER BY target_date DESC) FILTER (name IS NOT NULL) AS name,
        first(sector ORDER BY target_date DESC) FILTER (sector IS NOT NULL) AS sector
    FROM cells
    GROUP BY code
)
SELECT d.target_date, s.code, s.name, s.sector, {{metrics}},
    u.ref_url_1, u.ref_url_2, u.ref_url_3
FROM securities s
CROSS JOIN month_ends d
LEFT JOIN cells c ON c.code = s.code AND c.target_date = d.target_date
JOIN urls u ON u.code = s.code
