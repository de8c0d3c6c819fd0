WITH RECURSIVE {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-09-08' AND '2025-09-12'),
{{urls}},
valued AS (FROM selected LEFT JOIN dated_valuations USING (target_date, code)),
growing AS (
    SELECT DISTINCT code, name, sector, DATE '2025-09-12' AS next_date, []::DOUBLE[] AS cells
    FROM valued
    UNION ALL
    SELECT e.code, e.name, e.sector, next_date - 1, cells || [pbr, price]
    FROM growing e
    LEFT JOIN valued x ON x.target_date = next_date AND {{same_entity}}
    WHERE next_date >= '2025-09-08'
)
SELECT
    (
        SELECT string_agg(strftime(target_date, '%Y%m%d'), ',' ORDER BY target_date DESC)
        FROM (SELECT DISTINCT target_date FROM selected)
    ) AS period,
    g.code, name, sector,
    cells[1] AS pbr_20250912, cells[2] AS share_price_20250912,
    cells[3] AS pbr_20250911, cells[4] AS share_price_20250911,
    cells[5] AS pbr_20250910, cells[6] AS share_price_20250910,
    cells[7] AS pbr_20250909, cells[8] AS share_price_20250909,
    cells[9] AS pbr_20250908, cells[10] AS share_price_20250908,
    ref_url_1, ref_url_2, ref_url_3
FROM growing g
JOIN urls u ON g.code IS NOT DISTINCT FROM u.code
WHERE len(cells) = 10
