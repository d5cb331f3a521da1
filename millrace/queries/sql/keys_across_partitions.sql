SELECT source, msg_key, count(*) AS partitions, sum(sent)::BIGINT AS records, (sum(sent) - max(sent))::BIGINT AS strays
FROM (
    SELECT source, msg_key, partition_no, count(*) AS sent
    FROM (FROM messages UNION ALL BY NAME FROM PARSED(mixed_messages))
    WHERE msg_key IS NOT NULL
    GROUP BY ALL
)
GROUP BY source, msg_key
HAVING count(*) > 1
