WITH {{snapshots}},
selected AS (FROM dated_listings),
{{urls}}
SELECT code, target_date, ref_url_1 AS nikkeiurl, ref_url_2 AS quickurl, ref_url_3 AS sbiurl
FROM urls
