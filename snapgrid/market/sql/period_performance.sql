WITH {{daily}},
peaks AS (SELECT *, max(price) OVER (PARTITION BY code ORDER BY target_date) AS peak FROM prices)
SELECT code, min(target_date) AS first_date, max(target_date) AS last_date, count(*) AS date_count,
    last(price ORDER BY target_date) / first(price ORDER BY target_date) - 1 AS total_return,
    max(1 - price / peak) AS max_drawdown
FROM peaks
GROUP BY code
