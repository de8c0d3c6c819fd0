WITH {{updates}},
deliveries AS (
    SELECT DISTINCT update_id, withdrawn, make_timestamp(epoch_us(fetched_at)) AS utc_time
    FROM valuation_updates
)
SELECT to_timestamp(epoch(date_trunc('hour', utc_time))) AS hour_start, count(*) AS update_count,
    count(*) FILTER (d.withdrawn) AS withdrawal_count,
    count(*) FILTER (u.code IS NULL) AS unusable_count,
    count(*) FILTER (u.target_date < utc_time::DATE) AS backdated_count
FROM deliveries d LEFT JOIN usable_updates u USING (update_id)
GROUP BY ALL
