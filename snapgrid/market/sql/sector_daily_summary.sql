WITH {{snapshots}},
ratios AS (
    SELECT target_date, code, max(sector) AS sector, max(per) FILTER (isfinite(per)) AS per,
        max(pbr) FILTER (isfinite(pbr)) AS pbr,
        max(yield_rate) FILTER (isfinite(yield_rate)) AS yield_rate
    FROM usable_valuations
    GROUP BY ALL
)
SELECT target_date, if(grouping(sector) = 1, 'market', 'sector') AS level, sector,
    count(*) AS code_count, median(per) AS median_per, median(pbr) AS median_pbr,
    avg(yield_rate) AS mean_yield
FROM ratios
GROUP BY target_date, ROLLUP (sector)
