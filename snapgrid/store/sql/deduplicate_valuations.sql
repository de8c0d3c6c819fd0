WITH {{snapshots}},
known AS (
    SELECT target_date, code, sector,
        [x FOR x IN [COLUMNS(* EXCLUDE (target_date, code, sector))] IF NOT isnan(x)][1]
    FROM usable_valuations
)
SELECT *, count(*) OVER (PARTITION BY target_date, code) - 1 AS dropped_rows
FROM known
QUALIFY row_number() OVER (
    PARTITION BY target_date, code
    ORDER BY
        list_count([price, per, yield_rate, pbr, roe, earning_yield]) + list_count([sector]) DESC,
        price DESC NULLS LAST, per DESC NULLS LAST, yield_rate DESC NULLS LAST, pbr DESC NULLS LAST,
        roe DESC NULLS LAST, earning_yield DESC NULLS LAST, sector DESC NULLS LAST
) = 1
