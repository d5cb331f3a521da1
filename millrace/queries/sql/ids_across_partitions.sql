SELECT source, id, count(*) AS partitions, sum(sent)::BIGINT AS records, (sum(sent) - max(sent))::BIGINT AS strays
FROM (
    SELECT 'device_changes' AS source, id, partition_no, count(*) AS sent FROM key_events GROUP BY ALL
    UNION ALL
    SELECT source, id, partition_no, count(*) FROM registrations WHERE id IS NOT NULL GROUP BY ALL
)
GROUP BY source, id
HAVING count(*) > 1
