WITH {{snapshots}},
{{updates}},
{{request_ranges}},
writes AS (
    SELECT * REPLACE (
        coalesce(workbook, 'MarketData') AS workbook,
        coalesce(sheet_name, 'StockData_統合') AS sheet_name
    )
    FROM request_ranges
    SEMI JOIN (SELECT DISTINCT target_date FROM dated_listings)
        ON target_date BETWEEN start_date AND end_date
),
held AS (
    FROM writes
    QUALIFY row_number() OVER (
        PARTITION BY workbook, sheet_name ORDER BY requested_at DESC, request_id DESC
    ) = 1
),
outdated AS (
    SELECT DISTINCT workbook, sheet_name, request_id, requested_at, target_date
    FROM held
    JOIN (FROM usable_updates SEMI JOIN usable_listings USING (target_date, code))
        ON target_date BETWEEN start_date AND end_date AND fetched_at > requested_at
)
SELECT workbook, sheet_name, request_id, requested_at,
    string_agg(strftime(target_date, '%Y%m%d'), ',' ORDER BY target_date DESC) AS stale_dates
FROM outdated
GROUP BY ALL
