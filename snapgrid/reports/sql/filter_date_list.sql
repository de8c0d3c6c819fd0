WITH {{snapshots}}
SELECT * FROM dated_listings WHERE target_date IN ('2025-06-30', '2025-07-31', '2025-08-29')
