SELECT 'listings' AS source_table, * FROM listings
UNION ALL BY NAME
SELECT 'valuations' AS source_table, * FROM valuations
UNION ALL BY NAME
SELECT 'ratings' AS source_table, * FROM ratings
