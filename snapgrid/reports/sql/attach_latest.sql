WITH {{snapshots}},
selected AS (FROM dated_listings),
{{urls}}
SELECT DISTINCT l.code, name, ref_url_1, ref_url_2, ref_url_3
FROM selected l JOIN urls u ON l.code IS NOT DISTINCT FROM u.code
