WITH {{entity_prices}}
PIVOT entity_prices ON strftime(target_date, 'high_%Y%m') USING max(known_price)
GROUP BY code, name, sector
