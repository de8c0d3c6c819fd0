WITH {{snapshots}},
selected AS (FROM usable_listings WHERE target_date BETWEEN '2025-08-01' AND '2025-08-31'),
{{sectors}}
SELECT code, count(DISTINCT [name, sector]) AS entity_count, count(DISTINCT [name]) AS name_count,
    count(DISTINCT sector) AS sector_count,
    count(DISTINCT target_date) FILTER (NOT valued) AS unvalued_dates,
    count(DISTINCT target_date) FILTER (valued AND sector IS NULL) AS null_sector_dates
FROM with_sectors
GROUP BY code
HAVING entity_count > 1
