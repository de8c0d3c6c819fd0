-- Needs: long. Its metrics as text, with missing values blank.
known_long AS (
    SELECT * REPLACE (
        if(isnan(price), NULL, price) AS price, nullif(per, 'nan') AS per,
        if(isnan(yield_rate), NULL, yield_rate) AS yield_rate, if(isnan(pbr), NULL, pbr) AS pbr,
        if(isnan(roe_n), NULL, roe_n) AS roe_n,
        if(isnan(earning_yield), NULL, earning_yield) AS earning_yield,
        if(isnan(sales), NULL, sales) AS sales, if(isnan(profit), NULL, profit) AS profit
    )
    FROM long
),
long_text AS (
    SELECT target_date, code, name, sector,
        coalesce(COLUMNS(* EXCLUDE (target_date, code, name, sector))::VARCHAR, '')
    FROM known_long
)
