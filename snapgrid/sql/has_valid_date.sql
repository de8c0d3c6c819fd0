regexp_full_match(target_date, '[0-9]{8}') AND target_date >= '0001'
        AND try_strptime(target_date, '%Y%m%d') IS NOT NULL
