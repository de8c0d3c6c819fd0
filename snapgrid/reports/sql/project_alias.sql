WITH {{snapshots}},
selected AS (FROM dated_listings),
{{long}}
SELECT * FROM long
