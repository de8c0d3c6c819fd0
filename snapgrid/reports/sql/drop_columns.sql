WITH {{snapshots}},
selected AS (FROM dated_listings),
{{long}}
SELECT code, name, sector, {{metrics}} FROM long
