WITH {{request_ranges}}
SELECT request_id, start_date, end_date,
    if(end_date < start_date, 0, end_date - start_date + 1) AS day_count
FROM request_ranges
