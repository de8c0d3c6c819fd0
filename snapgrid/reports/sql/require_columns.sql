WITH {{snapshots}},
selected AS (FROM dated_listings),
{{long}}
SELECT target_date, code, name, sector, ref_url_1, ref_url_2, ref_url_3 FROM long
