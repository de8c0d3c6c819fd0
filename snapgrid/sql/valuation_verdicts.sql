split_lines AS (
    SELECT line_id, raw_line,
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields
    FROM valuation_lines
),
unquoted AS (
    SELECT *,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw_fields] AS fields,
        fields[1] AS target_date
    FROM split_lines
),
checked AS (
    SELECT *,
        CASE
            WHEN raw_line = '' THEN 'blank'
            WHEN split_part(raw_line, ',', 1) IN ('target_date', '"target_date"') THEN 'header'
            WHEN len(fields) != 9 OR array_to_string(raw_fields, ',') != raw_line THEN 'bad_shape'
            WHEN (fields[2] IS NOT NULL AND {{has_valid_date}}) IS NOT TRUE THEN 'bad_key'
            WHEN len([f FOR f IN fields[4:] IF NOT regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')]) > 0
                THEN 'bad_number'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', fields, NULL) AS ok
    FROM unquoted
),
verdicts AS (
    SELECT line_id, status, strptime(ok[1], '%Y%m%d')::DATE AS target_date, ok[2] AS code,
        ok[3] AS sector, ok[4]::DOUBLE AS price, ok[5]::DOUBLE AS per, ok[6]::DOUBLE AS yield_rate,
        ok[7]::DOUBLE AS pbr, ok[8]::DOUBLE AS roe, ok[9]::DOUBLE AS earning_yield
    FROM checked
)
