spec_parts AS (
    SELECT *, [
        regexp_replace(part, '^[\p{Z}\x09-\x0d\x85]+|[\p{Z}\x09-\x0d\x85]+$', '', 'g')
        FOR part IN string_split(date_spec, '-')
    ] AS parts
    FROM report_requests
),
spec_bounds AS (
    SELECT *, [
        if(regexp_full_match(k, '[0-9]{8}') AND k >= '0001', try_strptime(k, '%Y%m%d')::DATE, NULL)
        FOR k IN [parts[1], if(len(parts[-1]) = 4, parts[1][:4], '') || parts[-1]]
    ] AS bounds
    FROM spec_parts
),
request_ranges AS (
    SELECT request_id, requested_at, workbook, sheet_name,
        len(parts) <= 2 AND list_count(bounds) = 2 AS valid,
        if(valid, bounds[1], NULL) AS start_date,
        if(valid, bounds[2], NULL) AS end_date
    FROM spec_bounds
)
