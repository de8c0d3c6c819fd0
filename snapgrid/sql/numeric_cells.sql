numeric_cells AS (
    SELECT target_date, code, metric, value
    FROM dated_valuations
    UNPIVOT INCLUDE NULLS (value FOR metric IN (price, per, yield_rate, pbr, roe, earning_yield))
    UNION ALL
    SELECT target_date, code, metric, value
    FROM dated_ratings
    UNPIVOT INCLUDE NULLS (value FOR metric IN (sales, profit, {{scores}}))
)
