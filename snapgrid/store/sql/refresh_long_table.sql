WITH {{snapshots}},
{{updates}},
applied AS (
    FROM usable_updates
    WHERE fetched_at >= TIMESTAMPTZ '2025-08-08 00:00:00+00'
        AND fetched_at < TIMESTAMPTZ '2025-08-09 00:00:00+00'
),
{{winners}}
SELECT {{long_columns}}
FROM dated_listings
LEFT JOIN corrected USING (target_date, code)
LEFT JOIN dated_ratings USING (target_date, code)
WHERE target_date BETWEEN '2025-08-01' AND '2025-08-31'
