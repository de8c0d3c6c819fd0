WITH {{daily}}
SELECT code, date_trunc('week', target_date)::DATE AS week_start,
    first(price ORDER BY target_date) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY target_date) AS close_price, count(*) AS date_count
FROM prices
GROUP BY ALL
