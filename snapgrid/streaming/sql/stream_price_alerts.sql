WITH {{daily}},
{{updates}}
SELECT update_id, target_date, code, fetched_at, p.price AS published_price, u.price AS new_price,
    u.price / p.price - 1 AS change_rate
FROM usable_updates u JOIN prices p USING (target_date, code)
WHERE NOT withdrawn AND isfinite(u.price) AND u.price > 0 AND 10 * abs(u.price - p.price) > p.price
