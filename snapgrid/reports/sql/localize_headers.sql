WITH {{combinations}}
SELECT p.* RENAME (code AS "コード", name AS "企業名", sector AS "セクター"),
    ref_url_1, ref_url_2, ref_url_3
FROM (
{{pivoted}}
) p
JOIN urls u ON p.code IS NOT DISTINCT FROM u.code
