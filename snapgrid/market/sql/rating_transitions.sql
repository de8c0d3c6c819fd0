WITH {{daily}},
moves AS (
    SELECT code, lag(rating) OVER (PARTITION BY code ORDER BY target_date) AS from_rating,
        rating AS to_rating
    FROM grades
    QUALIFY from_rating IS NOT NULL
)
SELECT from_rating, to_rating, count(*) AS transition_count, count(DISTINCT code) AS code_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_rating) AS share
FROM moves
GROUP BY from_rating, to_rating
