SELECT coalesce(COLUMNS(['target_date', 'code', 'sector']), ''),
    coalesce(
        [x::VARCHAR FOR x IN [COLUMNS(* EXCLUDE (target_date, code, sector))] IF NOT isnan(x)][1],
        ''
    )
FROM valuations
