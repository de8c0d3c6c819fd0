-- Needs: selected.
with_sectors AS (
    SELECT l.target_date, l.code, l.name, v.sector, v.code IS NOT NULL AS valued
    FROM selected l
    LEFT JOIN dated_valuations v ON l.target_date = v.target_date AND l.code = v.code
)
