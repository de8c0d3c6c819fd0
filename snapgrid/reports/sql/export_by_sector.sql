WITH RECURSIVE {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-08-25' AND '2025-08-29'),
{{text_report}}
SELECT sector, count(*) AS row_count, count(DISTINCT code) AS code_count, column_count,
    sum(filled_cells)::BIGINT AS filled_cells
FROM text_report
GROUP BY ALL
