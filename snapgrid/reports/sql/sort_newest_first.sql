WITH {{snapshots}}
SELECT target_date, code, name,
    row_number() OVER (ORDER BY target_date DESC, code NULLS LAST, name NULLS LAST) AS position
FROM dated_listings
