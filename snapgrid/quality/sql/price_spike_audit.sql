WITH {{daily}}
SELECT code, target_date, price,
    lag(price) OVER history AS previous_price, lead(price) OVER history AS next_price,
    CASE
        WHEN price > 3 * previous_price AND price > 3 * next_price THEN 'up'
        WHEN previous_price > 3 * price AND next_price > 3 * price THEN 'down'
    END AS direction
FROM prices
WINDOW history AS (PARTITION BY code ORDER BY target_date)
QUALIFY direction IS NOT NULL
