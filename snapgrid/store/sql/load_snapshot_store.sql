WITH keys AS (
    SELECT 'listings' AS source_table, target_date, code FROM listings
    UNION ALL SELECT 'valuations', target_date, code FROM valuations
    UNION ALL SELECT 'ratings', target_date, code FROM ratings
),
stored AS (
    SELECT source_table, code,
        strptime(if({{has_valid_date}}, target_date, NULL), '%Y%m%d')::DATE AS day
    FROM keys
)
SELECT source_table, day AS target_date, count(*) AS row_count, count(DISTINCT code) AS code_count,
    count(*) - count(code) AS null_code_rows
FROM stored
GROUP BY ALL
