WITH {{snapshots}},
days AS (
    SELECT target_date, strftime(target_date, '%Y%m%d') AS date_key, count(*) AS listing_rows
    FROM dated_listings
    WHERE target_date BETWEEN '2025-06-20' AND '2025-09-05'
    GROUP BY ALL
)
SELECT target_date, date_key,
    row_number() OVER (ORDER BY target_date) AS oldest_first,
    row_number() OVER (ORDER BY target_date DESC) AS newest_first,
    listing_rows,
    (SELECT string_agg(date_key, ',' ORDER BY date_key DESC) FROM days) AS period
FROM days
