WITH {{snapshots}}
SELECT target_date,
    row_number() OVER (ORDER BY target_date) AS oldest_first,
    row_number() OVER (ORDER BY target_date DESC) AS newest_first
FROM (SELECT DISTINCT target_date FROM dated_listings)
