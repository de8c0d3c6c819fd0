WITH {{snapshots}}
SELECT * FROM dated_listings WHERE target_date BETWEEN '2025-08-01' AND '2025-08-31'
