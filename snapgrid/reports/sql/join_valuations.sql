WITH {{snapshots}}
SELECT target_date, code, name, sector, price, per, yield_rate, pbr, roe AS roe_n, earning_yield
FROM dated_listings LEFT JOIN dated_valuations USING (target_date, code)
