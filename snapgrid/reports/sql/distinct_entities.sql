WITH {{snapshots}},
selected AS (FROM dated_listings),
{{sectors}}
SELECT code, name, sector, min(target_date) AS first_date, max(target_date) AS last_date,
    count(DISTINCT target_date) AS date_count
FROM with_sectors
GROUP BY ALL
