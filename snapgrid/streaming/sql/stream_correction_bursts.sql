WITH {{updates}},
pauses AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_time) AS quiet
    FROM usable_updates
    WINDOW in_time AS (PARTITION BY code ORDER BY fetched_at)
),
numbered AS (
    SELECT *,
        count(*) FILTER (quiet > 6 * 3600e6) OVER (PARTITION BY code ORDER BY fetched_at) AS burst
    FROM pauses
)
SELECT code, min(fetched_at) AS burst_start, max(fetched_at) AS burst_end, count(*) AS update_count,
    min(target_date) AS first_date, max(target_date) AS last_date
FROM numbered
GROUP BY code, burst
