WITH {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-08-06' AND '2025-08-08'),
{{report_by_date}}
SELECT * FROM report_by_date
