-- Needs: combinations.
SELECT code, name, sector, COLUMNS('^([0-9]{8})_(.*)$') AS '\2_\1'
FROM (
    PIVOT combinations ON day USING
        first(price) AS price, first(per) AS per, first(yield_rate) AS yield_rate,
        first(pbr) AS pbr, first(roe_n) AS roe_n, first(earning_yield) AS earning_yield,
        first(rating) AS rating, first(sales) AS sales, first(profit) AS profit,
        first(scale) AS scale, first(cheap) AS cheap, first(growth) AS growth,
        first(profitab) AS profitab, first(safety) AS safety, first(risk) AS risk,
        first(return_rate) AS return_rate, first(liquidity) AS liquidity, first(trend) AS trend,
        first(forex) AS forex, first(technical) AS technical
    GROUP BY code, name, sector, combination
)
