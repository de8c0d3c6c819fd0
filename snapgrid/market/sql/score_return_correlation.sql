WITH {{daily}},
moves AS (
    SELECT target_date, code,
        lead(price) OVER (PARTITION BY code ORDER BY target_date) / price AS move
    FROM prices
    QUALIFY move IS NOT NULL
),
cells AS (
    SELECT target_date, code, score, max(value) AS value
    FROM usable_ratings UNPIVOT (value FOR score IN ({{scores}}))
    GROUP BY ALL
),
ranks AS (
    SELECT target_date, score,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS x,
        (rank() OVER by_move + count(*) OVER by_move) / 2 AS y
    FROM cells JOIN moves USING (target_date, code)
    WINDOW by_value AS (PARTITION BY target_date, score ORDER BY value),
        by_move AS (PARTITION BY target_date, score ORDER BY move)
)
SELECT target_date, score, count(*) AS code_count,
    CASE
        WHEN count(*) < 3 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
        WHEN abs(corr(x, y)) < 1e-12 THEN 0
        ELSE corr(x, y)
    END AS rank_correlation
FROM ranks
GROUP BY ALL
