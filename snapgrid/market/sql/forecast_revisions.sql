WITH {{snapshots}},
{{numeric_cells}},
forecasts AS (
    SELECT code, metric, target_date, max(value) AS new_value
    FROM numeric_cells
    WHERE code IS NOT NULL AND metric IN ('sales', 'profit') AND isfinite(value)
    GROUP BY ALL
)
SELECT code, metric, target_date, lag(target_date) OVER history AS previous_date,
    lag(new_value) OVER history AS old_value, new_value,
    (new_value - old_value) / nullif(abs(old_value), 0) AS change_rate
FROM forecasts
WINDOW history AS (PARTITION BY code, metric ORDER BY target_date)
QUALIFY new_value != old_value
