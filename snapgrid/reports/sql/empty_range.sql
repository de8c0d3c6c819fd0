WITH RECURSIVE {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-09-08' AND '2025-09-12'),
{{text_report}}
{{text_rows}}
