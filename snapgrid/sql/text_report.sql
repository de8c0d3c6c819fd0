-- Needs: selected, in a recursive WITH. Appends one date's cells at a time, newest first.
{{report}},
{{long_text}},
numbered_dates AS (
    SELECT target_date, row_number() OVER (ORDER BY target_date DESC) AS block FROM report_dates
),
growing AS (
    SELECT code, name, sector, 0::BIGINT AS block, []::VARCHAR[] AS cells FROM entities
    UNION ALL
    SELECT e.code, e.name, e.sector, d.block,
        e.cells || [coalesce(cell, '') FOR cell IN [{{metrics}}]]
    FROM growing e
    JOIN numbered_dates d ON d.block = e.block + 1
    LEFT JOIN long_text x ON x.target_date = d.target_date AND {{same_entity}}
),
text_report AS (
    SELECT period, column_count, code, name, sector, cells,
        len([cell FOR cell IN cells IF cell != '']) AS filled_cells
    FROM growing, report_period
    WHERE len(cells) = column_count - 7
)
