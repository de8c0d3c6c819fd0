WITH {{snapshots}}
SELECT
    coalesce(string_agg(strftime(target_date, '%Y%m%d'), ',' ORDER BY target_date DESC), '')
        AS period,
    count(*) AS date_count
FROM (SELECT DISTINCT target_date FROM dated_listings)
