WITH {{daily}}
SELECT target_date, code, coalesce(v.n, 0) AS valuation_rows, coalesce(r.n, 0) AS rating_rows,
    v.n + r.n IS NOT NULL AS ready
FROM names
LEFT JOIN (SELECT target_date, code, count(*) AS n FROM usable_valuations GROUP BY ALL) v
    USING (target_date, code)
LEFT JOIN (SELECT target_date, code, count(*) AS n FROM usable_ratings GROUP BY ALL) r
    USING (target_date, code)
