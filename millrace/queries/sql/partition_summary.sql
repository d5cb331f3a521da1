SELECT source, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages,
       last_offset - first_offset + 1 - count(*) AS missing_offsets, count(*) - count(msg_value) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, max(msg_ts) AS newest,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (FROM messages UNION ALL BY NAME FROM PARSED(mixed_messages))
GROUP BY source, partition_no
