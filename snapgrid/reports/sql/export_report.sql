WITH RECURSIVE {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-08-04' AND '2025-08-08'),
{{text_report}}
{{text_rows}}
