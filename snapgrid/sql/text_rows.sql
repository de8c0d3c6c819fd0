-- Needs: text_report.
SELECT coalesce(COLUMNS(*), '')
FROM (
    SELECT period, t.code, name, sector, array_to_string(cells, '|') AS cells,
        ref_url_1, ref_url_2, ref_url_3
    FROM text_report t
    JOIN urls u ON t.code IS NOT DISTINCT FROM u.code
)
