-- Needs: selected. Each joined row comes once per combination of the entity's other dates.
{{report}},
shown AS (
    SELECT d.target_date, e.code, e.name, e.sector, {{metrics}},
        e.row_count // count(*) OVER (PARTITION BY d.target_date, e.code, e.name, e.sector) AS times
    FROM entities e
    CROSS JOIN report_dates d
    LEFT JOIN long x ON x.target_date = d.target_date AND {{same_entity}}
),
report_by_date AS (
    SELECT s.* EXCLUDE (times, copy), u.ref_url_1, u.ref_url_2, u.ref_url_3
    FROM (SELECT *, unnest(range(times)) AS copy FROM shown) s
    JOIN urls u ON s.code IS NOT DISTINCT FROM u.code
)
