WITH {{snapshots}}
SELECT DISTINCT * FROM dated_listings
