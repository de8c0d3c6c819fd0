WITH RECURSIVE {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-08-01' AND '2025-08-04'),
{{text_report}}
SELECT period, coalesce(code, '') AS code, coalesce(name, '') AS name,
    coalesce(sector, '') AS sector, column_count, filled_cells
FROM text_report
