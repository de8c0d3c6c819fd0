WITH {{snapshots}},
{{updates}},
applied AS (FROM usable_updates WHERE fetched_at <= TIMESTAMPTZ '2025-08-15 00:00:00+00'),
{{winners}}
SELECT * EXCLUDE (update_id, fetched_at) FROM corrected
