WITH RECURSIVE {{daily}},
passes AS (
    SELECT target_date, sector, count(*) AS code_count, 0::BIGINT AS rounds, list(per) AS kept
    FROM pers
    GROUP BY ALL
    UNION ALL
    SELECT target_date, sector, code_count, rounds + 1,
        [per FOR per IN kept IF abs(per - mean) <= reach] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) AS reach FROM passes)
    WHERE list_min(kept) < list_max(kept) AND len(remaining) < len(kept)
)
SELECT target_date, sector, len(kept) AS kept_count, code_count - len(kept) AS removed_count,
    rounds, list_avg(kept) AS mean_per, list_min(kept) AS min_per, list_max(kept) AS max_per
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY target_date, sector)
