WITH {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-08-01' AND '2025-08-31'),
{{report}}
SELECT d.target_date, e.code, e.name, e.sector, {{metrics}},
    u.ref_url_1, u.ref_url_2, u.ref_url_3
FROM entities e
CROSS JOIN report_dates d
LEFT JOIN long x ON x.target_date = d.target_date AND {{same_entity}}
JOIN urls u ON e.code IS NOT DISTINCT FROM u.code
WHERE e.row_count = 1
