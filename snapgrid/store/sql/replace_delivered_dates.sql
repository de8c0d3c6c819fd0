WITH {{snapshots}},
{{valuation_verdicts}},
delivered AS (SELECT * EXCLUDE (line_id, status) FROM verdicts WHERE status = 'ok')
SELECT *, 'stored' AS origin FROM dated_valuations ANTI JOIN delivered USING (target_date)
UNION ALL
SELECT *, 'delivered' FROM delivered
