WITH documents AS (
    -- DuckDB accepts trailing commas, NaN and Infinity, so look for those outside the strings.
    SELECT line_id, raw_line,
        regexp_replace(raw_line, '"(?:[^"\\]|\\.)*"', '""', 'g') AS outline,
        if(json_valid(raw_line) AND NOT regexp_matches(outline, '(?i),\s*[}\]]|nan|inf'),
            raw_line, NULL)::JSON AS j,
        j ->> 'target_date' AS target_date
    FROM rating_lines
),
checked AS (
    SELECT line_id,
        CASE
            WHEN raw_line = '' THEN 'blank'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (json_type(j, 'code') = 'VARCHAR' AND {{has_valid_date}}) IS NOT TRUE
                THEN 'bad_key'
            WHEN json_type(j, 'rating') NOT IN ('NULL', 'VARCHAR')
                OR json_type(j, 'sales') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                OR json_type(j, 'profit') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                OR list_bool_or([
                    json_type(j, score) != 'NULL' AND (
                        json_type(j, score) NOT LIKE '%BIGINT'
                        OR try_cast(j ->> score AS BIGINT) IS NULL
                    )
                    FOR score IN string_split('{{scores}}', ', ')
                ])
                THEN 'bad_type'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', j, NULL) AS ok
    FROM documents
)
SELECT line_id, status, strptime(ok ->> 'target_date', '%Y%m%d')::DATE AS target_date,
    ok ->> 'code' AS code, ok ->> 'rating' AS rating,
    (ok ->> 'sales')::DOUBLE AS sales, (ok ->> 'profit')::DOUBLE AS profit,
    (ok ->> 'scale')::BIGINT AS scale, (ok ->> 'cheap')::BIGINT AS cheap,
    (ok ->> 'growth')::BIGINT AS growth, (ok ->> 'profitab')::BIGINT AS profitab,
    (ok ->> 'safety')::BIGINT AS safety, (ok ->> 'risk')::BIGINT AS risk,
    (ok ->> 'return_rate')::BIGINT AS return_rate, (ok ->> 'liquidity')::BIGINT AS liquidity,
    (ok ->> 'trend')::BIGINT AS trend, (ok ->> 'forex')::BIGINT AS forex,
    (ok ->> 'technical')::BIGINT AS technical
FROM checked
