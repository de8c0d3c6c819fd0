WITH {{snapshots}},
versions AS (
    SELECT 'listings' AS source_table, *, count(*) AS copies FROM usable_listings GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'valuations' AS source_table, *, count(*) AS copies FROM usable_valuations GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'ratings' AS source_table, *, count(*) AS copies FROM usable_ratings GROUP BY ALL
)
SELECT source_table, target_date, code, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM versions
GROUP BY ALL
HAVING sum(copies) > 1
