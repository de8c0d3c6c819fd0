WITH {{updates}}
SELECT update_id, target_date, code, sector, price, per, yield_rate, pbr, roe, earning_yield,
    withdrawn, row_number() OVER in_turn AS version, fetched_at AS valid_from,
    lead(fetched_at) OVER in_turn AS valid_to, valid_to IS NULL AND NOT withdrawn AS is_current
FROM usable_updates
WINDOW in_turn AS (PARTITION BY target_date, code ORDER BY fetched_at, update_id)
