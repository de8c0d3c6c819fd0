WITH {{daily}},
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY code ORDER BY target_date)
            - row_number() OVER (PARTITION BY code, name ORDER BY target_date) AS island
    FROM names
    WHERE name IS NOT NULL
)
SELECT code, min(target_date) AS valid_from,
    lead(min(target_date)) OVER (PARTITION BY code ORDER BY min(target_date)) AS valid_to,
    name, count(*) AS date_count
FROM islands
GROUP BY code, name, island
