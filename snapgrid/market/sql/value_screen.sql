WITH {{daily}}
SELECT code, name, sector, rating, per, median(per) OVER (PARTITION BY sector) AS sector_median_per
FROM names
LEFT JOIN daily_valuations USING (target_date, code)
LEFT JOIN grades USING (target_date, code)
WHERE target_date = (SELECT max(target_date) FROM names)
QUALIFY sector IS NOT NULL AND rating IN ('A', 'B') AND per < sector_median_per
