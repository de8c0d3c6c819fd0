WITH {{combinations}}
SELECT p.code, name, sector, COLUMNS('^([0-9]{8})_(.*)$') AS '\2_\1', ref_url_1, ref_url_2, ref_url_3
FROM (
    PIVOT combinations ON day USING
        first(price) AS "株価", first(per) AS "予想PER", first(yield_rate) AS "予想配当利回り",
        first(pbr) AS "PBR（実績）", first(roe_n) AS "ROE（予想）", first(earning_yield) AS "株式益回り（予想）",
        first(rating) AS "レーティング", first(sales) AS "売上高予想", first(profit) AS "経常利益予想",
        first(scale) AS "規模", first(cheap) AS "割安度", first(growth) AS "成長",
        first(profitab) AS "収益性", first(safety) AS "安全性", first(risk) AS "リスク",
        first(return_rate) AS "リターン", first(liquidity) AS "流動性", first(trend) AS "トレンド",
        first(forex) AS "為替", first(technical) AS "テクニカル"
    GROUP BY code, name, sector, combination
) p
JOIN urls u ON p.code IS NOT DISTINCT FROM u.code
