usable_updates AS (
    SELECT DISTINCT {{typed_date}}
    FROM valuation_updates
    WHERE code IS NOT NULL AND {{has_valid_date}}
)
