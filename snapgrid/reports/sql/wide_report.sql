WITH {{snapshots}},
selected AS (
    FROM dated_listings
    WHERE target_date IN ('2025-08-02', '2025-08-04', '2025-08-06', '2025-08-08')
),
{{report_by_date}}
SELECT * FROM report_by_date
