WITH {{snapshots}},
{{request_ranges}},
selected AS (FROM dated_listings),
{{long}},
sizes AS (
    SELECT start_date, end_date, count(DISTINCT target_date) AS date_count,
        max(target_date) AS newest_date, count(DISTINCT code) AS code_count,
        count(target_date) AS long_rows
    FROM (SELECT DISTINCT start_date, end_date FROM request_ranges WHERE valid)
    LEFT JOIN long ON target_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT request_id,
    if(valid, if(date_count = 0, 'empty', 'exported'), 'invalid') AS status,
    date_count, newest_date, 7 + 20 * date_count AS column_count, code_count, long_rows
FROM request_ranges LEFT JOIN sizes USING (start_date, end_date)
