WITH {{snapshots}},
{{updates}},
applied AS (FROM usable_updates),
{{winners}}
SELECT * EXCLUDE (fetched_at) FROM corrected
