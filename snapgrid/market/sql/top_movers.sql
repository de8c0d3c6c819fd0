WITH {{daily}},
moves AS (
    SELECT n.target_date, n.code, n.name, now.price / was.price - 1 AS daily_return
    FROM names n
    JOIN calendar d ON d.target_date = n.target_date
    JOIN prices now ON now.code = n.code AND now.target_date = d.target_date
    JOIN prices was ON was.code = n.code AND was.target_date = d.previous_date
)
SELECT target_date, 'best' AS side,
    row_number() OVER (PARTITION BY target_date ORDER BY daily_return DESC, code) AS position,
    code, name, daily_return
FROM moves QUALIFY position <= 10
UNION ALL
SELECT target_date, 'worst',
    row_number() OVER (PARTITION BY target_date ORDER BY daily_return, code) AS position,
    code, name, daily_return
FROM moves QUALIFY position <= 10
