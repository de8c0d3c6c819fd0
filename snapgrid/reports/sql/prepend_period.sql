WITH {{combinations}}
SELECT (SELECT period FROM report_period) AS "日付", p.*, ref_url_1, ref_url_2, ref_url_3
FROM (
{{pivoted}}
) p
JOIN urls u ON p.code IS NOT DISTINCT FROM u.code
