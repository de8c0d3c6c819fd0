WITH {{daily}}
SELECT target_date, code, sector, per,
    rank() OVER (PARTITION BY target_date ORDER BY per) AS market_rank,
    rank() OVER in_sector AS sector_rank, percent_rank() OVER in_sector AS sector_percentile
FROM pers
WINDOW in_sector AS (PARTITION BY target_date, sector ORDER BY per)
