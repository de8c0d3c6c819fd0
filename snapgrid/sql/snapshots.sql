dated_listings AS (
    SELECT {{typed_date}} FROM listings WHERE {{has_valid_date}}
),
dated_valuations AS (
    SELECT {{typed_date}} FROM valuations WHERE {{has_valid_date}}
),
dated_ratings AS (
    SELECT {{typed_date}} FROM ratings WHERE {{has_valid_date}}
),
usable_listings AS (SELECT * FROM dated_listings WHERE code IS NOT NULL),
usable_valuations AS (SELECT * FROM dated_valuations WHERE code IS NOT NULL),
usable_ratings AS (SELECT * FROM dated_ratings WHERE code IS NOT NULL)
