SELECT source, msg_key, count(*) AS estimated_messages,
       (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS keyed_messages
FROM messages WHERE source IN ('status_messages', 'reading_batches', 'device_changes') AND msg_key IS NOT NULL
GROUP BY source, msg_key
QUALIFY estimated_messages * 100 >= keyed_messages
