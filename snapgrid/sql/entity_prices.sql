{{snapshots}},
entity_prices AS (
    SELECT target_date, code, name, sector, if(isnan(price), NULL, price) AS known_price
    FROM dated_listings LEFT JOIN dated_valuations USING (target_date, code)
)
