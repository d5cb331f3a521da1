WITH yields AS (
    SELECT source, partition_no, msg_offset, count(*) AS given, count(*) - count(id) AS nameless
    FROM records WHERE role = 'record' GROUP BY ALL
)
SELECT source, msg_ts::DATE AS load_day, count(*) AS messages,
       count(*) FILTER (coalesce(octet_length(msg_value), 0) = 0) AS blank,
       count(*) FILTER (octet_length(msg_value) > 0 AND doc IS NULL) AS unreadable,
       count(*) FILTER (doc IS NOT NULL AND given IS NULL) AS without_records,
       count(given) AS with_records, coalesce(sum(given), 0)::BIGINT AS records,
       coalesce(sum(nameless), 0)::BIGINT AS records_without_id
FROM messages LEFT JOIN yields USING (source, partition_no, msg_offset)
GROUP BY ALL
