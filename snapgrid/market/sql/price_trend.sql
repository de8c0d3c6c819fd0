WITH RECURSIVE {{daily}},
steps AS (
    SELECT *, row_number() OVER history AS step, price / lag(price) OVER history - 1 AS daily_return
    FROM prices
    WINDOW history AS (PARTITION BY code ORDER BY target_date)
),
smoothing AS (
    SELECT code, step, price AS smoothed FROM steps WHERE step = 1
    UNION ALL
    SELECT s.code, s.step, 0.2 * s.price + 0.8 * p.smoothed
    FROM smoothing p JOIN steps s ON s.code = p.code AND s.step = p.step + 1
)
SELECT code, target_date, price, daily_return,
    if(count(price) OVER five = 5, avg(price) OVER five, NULL) AS mean_5,
    if(count(daily_return) OVER twenty = 20, stddev_samp(daily_return) OVER twenty, NULL)
        AS volatility_20,
    smoothed
FROM steps JOIN smoothing USING (code, step)
WINDOW five AS (PARTITION BY code ORDER BY step ROWS 4 PRECEDING),
    twenty AS (PARTITION BY code ORDER BY step ROWS 19 PRECEDING)
