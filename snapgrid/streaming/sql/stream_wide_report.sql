WITH {{snapshots}},
selected AS (FROM dated_listings QUALIFY dense_rank() OVER (ORDER BY target_date DESC) <= 2),
{{report_by_date}}
SELECT * FROM report_by_date
