WITH {{daily}},
moves AS (
    SELECT *, price / lag(price) OVER (PARTITION BY code ORDER BY target_date) AS move FROM prices
)
SELECT sector, target_date, count(*) AS code_count, median(move) AS median_move,
    100 * product(median(move)) OVER (PARTITION BY sector ORDER BY target_date) AS index_level
FROM moves
WHERE sector IS NOT NULL AND move IS NOT NULL
GROUP BY sector, target_date
