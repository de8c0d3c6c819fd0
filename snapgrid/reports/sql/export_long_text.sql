WITH {{snapshots}},
selected AS (FROM dated_listings),
{{long}},
{{long_text}}
SELECT strftime(target_date, '%Y%m%d') AS target_date,
    coalesce(COLUMNS(* EXCLUDE (target_date)), '')
FROM long_text
