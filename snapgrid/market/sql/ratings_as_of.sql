WITH {{daily}},
views AS (
    SELECT target_date AS rating_date, code, rating,
        if(isnan(sales), NULL, sales) AS known_sales,
        if(isnan(profit), NULL, profit) AS known_profit
    FROM usable_ratings
)
SELECT target_date, n.code, rating_date, target_date - rating_date AS age_days, rating,
    known_sales AS sales, known_profit AS profit
FROM names n LEFT JOIN views v ON v.code = n.code AND rating_date <= target_date
QUALIFY row_number() OVER (
    PARTITION BY target_date, n.code
    ORDER BY rating_date DESC, known_sales DESC NULLS LAST, known_profit DESC NULLS LAST,
        rating DESC NULLS LAST
) = 1
