WITH {{daily}}
SELECT code, target_date, price
FROM (SELECT DISTINCT code FROM names)
CROSS JOIN calendar
LEFT JOIN (FROM prices SEMI JOIN names USING (target_date, code)) USING (target_date, code)
