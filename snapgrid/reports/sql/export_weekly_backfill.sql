WITH {{snapshots}},
selected AS (FROM dated_listings),
{{long}},
{{long_text}},
entity_days AS (
    SELECT date_trunc('week', target_date)::DATE AS week_start, code, name, sector, target_date,
        count(*) AS repeats, avg(len([c FOR c IN [{{metrics}}] IF c != ''])) AS mean_filled
    FROM long_text
    GROUP BY ALL
),
entities AS (
    SELECT week_start, product(repeats) AS row_count, row_count * sum(mean_filled) AS filled_cells
    FROM entity_days
    GROUP BY week_start, code, name, sector
),
weeks AS (
    SELECT week_start, 7 + 20 * count(*) AS column_count,
        string_agg(strftime(target_date, '%Y%m%d'), ',' ORDER BY target_date DESC) AS period
    FROM (SELECT DISTINCT week_start, target_date FROM entity_days)
    GROUP BY ALL
)
SELECT week_start, period, column_count, sum(row_count)::BIGINT AS row_count,
    sum(filled_cells)::BIGINT AS filled_cells
FROM weeks JOIN entities USING (week_start)
GROUP BY ALL
