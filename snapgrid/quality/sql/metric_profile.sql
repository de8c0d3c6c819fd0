WITH {{snapshots}},
{{numeric_cells}}
SELECT target_date, metric, count(*) AS row_count,
    count(*) FILTER (value IS NULL OR isnan(value)) AS missing_count,
    count(*) FILTER (isinf(value)) AS infinite_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM numeric_cells
GROUP BY ALL
