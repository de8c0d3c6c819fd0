WITH {{snapshots}},
{{updates}},
applied AS (FROM usable_updates),
{{winners}}
SELECT * FROM corrected
