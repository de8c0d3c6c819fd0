WITH {{snapshots}},
selected AS (FROM dated_listings),
{{long}}
SELECT count(*) AS row_count FROM long
