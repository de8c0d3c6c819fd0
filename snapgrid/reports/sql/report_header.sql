WITH {{snapshots}},
-- The report's Japanese headers, with the metrics in report order.
metrics (place, metric, label) AS (
    VALUES (1, 'price', '株価'), (2, 'per', '予想PER'), (3, 'yield_rate', '予想配当利回り'),
        (4, 'pbr', 'PBR（実績）'), (5, 'roe_n', 'ROE（予想）'),
        (6, 'earning_yield', '株式益回り（予想）'), (7, 'rating', 'レーティング'),
        (8, 'sales', '売上高予想'), (9, 'profit', '経常利益予想'), (10, 'scale', '規模'),
        (11, 'cheap', '割安度'), (12, 'growth', '成長'), (13, 'profitab', '収益性'),
        (14, 'safety', '安全性'), (15, 'risk', 'リスク'), (16, 'return_rate', 'リターン'),
        (17, 'liquidity', '流動性'), (18, 'trend', 'トレンド'), (19, 'forex', '為替'),
        (20, 'technical', 'テクニカル')
),
fixed (section, place, header) AS (
    VALUES (1, 1, '日付'), (1, 2, 'コード'), (1, 3, '企業名'), (1, 4, 'セクター'),
        (3, 1, 'ref_url_1'), (3, 2, 'ref_url_2'), (3, 3, 'ref_url_3')
),
headers AS (
    FROM fixed
    UNION ALL BY NAME
    SELECT 2 AS section, label || strftime(target_date, '_%Y%m%d') AS header, *
    FROM metrics, (SELECT DISTINCT target_date FROM dated_listings)
)
SELECT row_number() OVER (ORDER BY section, target_date DESC, place) AS position,
    header, metric, target_date
FROM headers
