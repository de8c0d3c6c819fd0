WITH {{snapshots}},
{{updates}},
applied AS (FROM usable_updates),
{{winners}}
SELECT v.*, fetched_at, update_id, withdrawn
FROM dated_valuations v LEFT JOIN winners USING (target_date, code)
