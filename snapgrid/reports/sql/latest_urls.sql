WITH {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-06-16' AND '2025-08-08'),
{{urls}}
SELECT * FROM urls
