WITH {{snapshots}},
selected AS (FROM dated_listings WHERE target_date BETWEEN '2025-08-04' AND '2025-08-08'),
{{report}},
numbered AS (
    SELECT *,
        row_number() OVER (ORDER BY code NULLS LAST, name NULLS LAST, sector NULLS LAST) AS position
    FROM (SELECT *, unnest(range(row_count)) FROM entities)
)
SELECT position, (position + 999) // 1000 AS page, position - 1000 * (page - 1) AS page_row,
    code, name, sector
FROM numbered
