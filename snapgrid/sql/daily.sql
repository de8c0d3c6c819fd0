{{snapshots}},
names AS (SELECT target_date, code, max(name) AS name FROM usable_listings GROUP BY ALL),
calendar AS (
    SELECT target_date, lag(target_date) OVER (ORDER BY target_date) AS previous_date
    FROM (SELECT DISTINCT target_date FROM names)
),
daily_valuations AS (
    SELECT target_date, code, max(sector) AS sector,
        max(price) FILTER (isfinite(price) AND price > 0) AS price,
        max(per) FILTER (isfinite(per) AND per > 0) AS per
    FROM usable_valuations
    GROUP BY ALL
),
prices AS (SELECT * EXCLUDE (per) FROM daily_valuations WHERE price IS NOT NULL),
pers AS (SELECT * EXCLUDE (price) FROM daily_valuations WHERE per IS NOT NULL),
grades AS (
    SELECT target_date, code, min(rating) AS rating
    FROM usable_ratings
    WHERE rating IN ('A', 'B', 'C', 'D', 'E')
    GROUP BY ALL
)
