WITH selected AS (
    SELECT *, day(ts) AS n, if(isnan(value), NULL, value) AS known
    FROM events
    WHERE ts::DATE BETWEEN '2024-01-01' AND '2024-01-07'
)
SELECT user_id, c_name AS name, c_mktsegment AS segment,
    nullif(count(*) FILTER (n = 7), 0) AS event_count_20240107,
    max(known) FILTER (n = 7) AS top_value_20240107,
    nullif(count(*) FILTER (n = 6), 0) AS event_count_20240106,
    max(known) FILTER (n = 6) AS top_value_20240106,
    nullif(count(*) FILTER (n = 5), 0) AS event_count_20240105,
    max(known) FILTER (n = 5) AS top_value_20240105,
    nullif(count(*) FILTER (n = 4), 0) AS event_count_20240104,
    max(known) FILTER (n = 4) AS top_value_20240104,
    nullif(count(*) FILTER (n = 3), 0) AS event_count_20240103,
    max(known) FILTER (n = 3) AS top_value_20240103,
    nullif(count(*) FILTER (n = 2), 0) AS event_count_20240102,
    max(known) FILTER (n = 2) AS top_value_20240102,
    nullif(count(*) FILTER (n = 1), 0) AS event_count_20240101,
    max(known) FILTER (n = 1) AS top_value_20240101,
    first(event_type ORDER BY ts DESC, event_type DESC NULLS LAST) AS latest_type
FROM selected
LEFT JOIN customer ON c_custkey = user_id
GROUP BY ALL
