* REPLACE (try_strptime(target_date, '%Y%m%d')::DATE AS target_date)
