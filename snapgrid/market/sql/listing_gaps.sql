WITH {{daily}},
spans AS (
    SELECT code, target_date AS since,
        lead(target_date) OVER (PARTITION BY code ORDER BY target_date) AS until
    FROM names
)
SELECT code, min(target_date) AS gap_start, max(target_date) AS gap_end, count(*) AS missed_dates
FROM spans JOIN calendar ON target_date > since AND target_date < until
GROUP BY code, since
