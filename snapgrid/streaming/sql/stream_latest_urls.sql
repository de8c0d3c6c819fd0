WITH {{snapshots}},
selected AS (FROM dated_listings),
{{urls}}
SELECT u.*, count(*) AS listing_rows
FROM urls u JOIN selected l ON u.code IS NOT DISTINCT FROM l.code
GROUP BY ALL
