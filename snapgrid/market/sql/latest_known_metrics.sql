WITH {{snapshots}},
{{numeric_cells}},
codes AS (SELECT code, max(target_date) AS last_date FROM usable_listings GROUP BY code)
SELECT code, metric, value, target_date AS value_date, last_date - target_date AS stale_days
FROM numeric_cells JOIN codes USING (code)
WHERE isfinite(value) AND target_date <= last_date
QUALIFY row_number() OVER (PARTITION BY code, metric ORDER BY target_date DESC, value DESC) = 1
