-- Needs: selected. An entity has as many report rows as the product of its dates' row counts.
{{long}},
{{urls}},
report_dates AS (SELECT DISTINCT target_date FROM selected),
report_period AS (
    SELECT string_agg(strftime(target_date, '%Y%m%d'), ',' ORDER BY target_date DESC) AS period,
        7 + 20 * count(*) AS column_count
    FROM report_dates
),
entity_days AS (SELECT code, name, sector, target_date, count(*) AS repeats FROM long GROUP BY ALL),
entities AS (
    SELECT code, name, sector, product(repeats)::BIGINT AS row_count FROM entity_days GROUP BY ALL
)
