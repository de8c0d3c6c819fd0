WITH {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-08-04' AND '2025-08-06'),
{{long}},
{{long_text}}
SELECT DISTINCT target_date, coalesce(code, '') AS code, coalesce(name, '') AS name,
    coalesce(sector, '') AS sector, metric, cell
FROM long_text UNPIVOT (cell FOR metric IN ({{metrics}}))
WHERE cell != ''
