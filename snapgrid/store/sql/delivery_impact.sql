WITH {{snapshots}},
{{valuation_verdicts}},
delivered AS (SELECT * EXCLUDE (line_id, status) FROM verdicts WHERE status = 'ok'),
contents AS (
    SELECT DISTINCT target_date, code, is_new, (
        sector, [if(isnan(x), NULL, x) FOR x IN [price, per, yield_rate, pbr, roe, earning_yield]]
    ) AS content
    FROM (
        SELECT *, false AS is_new FROM usable_valuations SEMI JOIN delivered USING (target_date)
        UNION ALL
        SELECT *, true FROM delivered
    )
),
codes AS (
    SELECT target_date,
        list(content ORDER BY content) FILTER (NOT is_new) AS old_rows,
        list(content ORDER BY content) FILTER (is_new) AS new_rows
    FROM contents
    GROUP BY target_date, code
)
SELECT target_date, count(*) FILTER (old_rows IS NULL) AS added,
    count(*) FILTER (new_rows IS NULL) AS removed,
    count(*) FILTER (old_rows != new_rows) AS changed,
    count(*) FILTER (old_rows = new_rows) AS unchanged
FROM codes
GROUP BY ALL
