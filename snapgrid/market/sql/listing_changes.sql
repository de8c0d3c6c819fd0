WITH {{daily}},
codes AS (SELECT code, min(target_date) AS first_date FROM names GROUP BY code)
SELECT d.target_date, c.code,
    CASE
        WHEN d.target_date = first_date THEN 'added'
        WHEN was.code IS NULL AND now.code IS NOT NULL THEN 'returned'
        WHEN was.code IS NOT NULL AND now.code IS NULL THEN 'removed'
        WHEN was.name IS DISTINCT FROM now.name THEN 'renamed'
    END AS change,
    was.name AS old_name, now.name AS new_name
FROM codes c
CROSS JOIN calendar d
LEFT JOIN names was ON was.code = c.code AND was.target_date = d.previous_date
LEFT JOIN names now ON now.code = c.code AND now.target_date = d.target_date
WHERE d.previous_date IS NOT NULL AND change IS NOT NULL
