-- Needs: selected, the listings to join.
long AS (
    SELECT {{long_columns}}
    FROM selected
    LEFT JOIN dated_valuations USING (target_date, code)
    LEFT JOIN dated_ratings USING (target_date, code)
)
