WITH texts AS (
    SELECT target_date AS stored_text, count(*) AS listing_rows,
        if({{has_valid_date}}, target_date, NULL) AS date_key
    FROM listings
    GROUP BY target_date
)
SELECT stored_text, listing_rows, strptime(date_key, '%Y%m%d')::DATE AS target_date, date_key
FROM texts
