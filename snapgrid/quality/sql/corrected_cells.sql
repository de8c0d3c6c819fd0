WITH {{snapshots}},
{{numeric_cells}},
{{updates}},
applied AS (FROM usable_updates SEMI JOIN usable_listings USING (target_date, code)),
{{winners}},
old_cells AS (
    SELECT target_date, code, metric, max(if(isnan(value), NULL, value)) AS old_value
    FROM numeric_cells
    GROUP BY ALL
),
new_cells AS (
    SELECT target_date, code, metric, update_id,
        if(withdrawn OR isnan(value), NULL, value) AS new_value
    FROM winners
    UNPIVOT INCLUDE NULLS (value FOR metric IN (price, per, yield_rate, pbr, roe, earning_yield))
)
SELECT target_date, code, metric, old_value, new_value,
    if(old_value IS NULL, 'filled', if(new_value IS NULL, 'cleared', 'changed')) AS change,
    update_id
FROM new_cells LEFT JOIN old_cells USING (target_date, code, metric)
WHERE old_value IS DISTINCT FROM new_value
