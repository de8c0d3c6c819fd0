WITH {{snapshots}},
selected AS (FROM dated_listings WHERE target_date = '2025-08-25'),
{{long}},
{{long_text}},
{{urls}},
block AS (SELECT code, name, sector, {{metrics}} FROM long_text)
SELECT coalesce(COLUMNS(*), '')
FROM (
    SELECT '20250825' AS period, b.code, name, sector,
        COLUMNS(b.* EXCLUDE (code, name, sector)) AS "\0_20250825",
        ref_url_1, ref_url_2, ref_url_3
    FROM block b
    JOIN urls u ON b.code IS NOT DISTINCT FROM u.code
)
