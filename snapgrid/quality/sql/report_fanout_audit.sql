WITH {{snapshots}},
selected AS (FROM dated_listings),
{{long}},
entity_days AS (SELECT code, name, sector, target_date, count(*) AS repeats FROM long GROUP BY ALL)
SELECT code, name, sector, count(*) FILTER (repeats > 1) AS repeated_dates,
    max(repeats) AS max_repeats,
    if(product(repeats) <= 1e12, product(repeats), NULL)::BIGINT AS report_rows,
    sum(log10(repeats)) AS log10_rows
FROM entity_days
GROUP BY ALL
HAVING max(repeats) > 1
