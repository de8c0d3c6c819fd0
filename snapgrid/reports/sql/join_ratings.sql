WITH {{snapshots}}
SELECT target_date, code, name, rating, sales, profit, {{scores}}
FROM dated_listings LEFT JOIN dated_ratings USING (target_date, code)
