-- Needs: applied, the corrections that count.
winners AS (
    SELECT * FROM applied
    QUALIFY row_number() OVER (
        PARTITION BY target_date, code ORDER BY fetched_at DESC, update_id DESC
    ) = 1
),
corrected AS (
    SELECT * FROM usable_valuations ANTI JOIN winners USING (target_date, code)
    UNION ALL BY NAME
    SELECT * EXCLUDE (withdrawn) FROM winners WHERE NOT withdrawn
)
