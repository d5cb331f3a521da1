SELECT source, partition_no, msg_offset, msg_ts,
       CASE WHEN value IS NULL THEN 'not_json' WHEN doc IS NULL THEN 'not_object'
            WHEN source IN ('reading_batches', 'device_lists') AND items IS NULL THEN 'bad_payload'
            WHEN source = 'device_changes' AND json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
       END AS reason,
       msg_key, msg_value
FROM messages WHERE octet_length(msg_value) > 0 AND reason IS NOT NULL
