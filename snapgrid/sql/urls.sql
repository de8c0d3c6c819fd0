-- Needs: selected.
urls AS (
    SELECT code, target_date, nikkeiurl AS ref_url_1, quickurl AS ref_url_2, sbiurl AS ref_url_3
    FROM selected
    QUALIFY row_number() OVER (
        PARTITION BY code
        ORDER BY target_date DESC, nikkeiurl DESC NULLS LAST, quickurl DESC NULLS LAST,
            sbiurl DESC NULLS LAST
    ) = 1
)
