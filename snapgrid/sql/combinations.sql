-- Numbers each entity's report rows; a number's digits say which repeat each date contributes.
{{snapshots}},
selected AS (FROM dated_listings),
{{report}},
places AS (
    SELECT *,
        (product(repeats) OVER (PARTITION BY code, name, sector ORDER BY target_date))::BIGINT
            // repeats AS place,
        (product(repeats) OVER (PARTITION BY code, name, sector))::BIGINT AS row_count
    FROM entity_days
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY code, name, sector, target_date) - 1 AS digit FROM long
),
combinations AS (
    SELECT e.combination, strftime(x.target_date, '%Y%m%d') AS day, x.*
    FROM (SELECT *, unnest(range(row_count)) AS combination FROM places) e
    JOIN numbered x ON x.target_date = e.target_date AND {{same_entity}}
        AND x.digit = e.combination // e.place % e.repeats
)
