WITH minutes AS (
    SELECT source, date_trunc('minute', msg_ts) AS minute_start, count(*) AS seen,
           sum(coalesce(octet_length(msg_value), 0)) AS bytes, max(coalesce(octet_length(msg_value), 0)) AS largest
    FROM messages GROUP BY ALL
)
SELECT source, date_trunc('hour', minute_start) AS hour_start, sum(seen)::BIGINT AS messages,
       sum(bytes)::BIGINT AS value_bytes, max(largest)::INT AS largest_value, max(seen) AS peak_per_minute
FROM minutes GROUP BY ALL
