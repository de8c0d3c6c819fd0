WITH {{snapshots}},
{{request_ranges}},
runs AS (
    SELECT request_id, requested_at, coalesce(workbook, 'MarketData') AS workbook,
        coalesce(sheet_name, 'StockData_統合') AS sheet_name,
        string_agg(strftime(target_date, '%Y%m%d'), ',' ORDER BY target_date DESC) AS written
    FROM request_ranges
    LEFT JOIN (SELECT DISTINCT target_date FROM dated_listings)
        ON target_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT workbook, sheet_name, count(*) AS request_count, count(written) AS write_count,
    last(request_id ORDER BY requested_at, request_id) FILTER (written IS NOT NULL) AS request_id,
    last(written ORDER BY requested_at, request_id) FILTER (written IS NOT NULL) AS period
FROM runs
GROUP BY ALL
