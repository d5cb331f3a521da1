WITH wrapped AS (
    SELECT *, if(json_type(value) = 'ARRAY', 'unwrapped', 'unquoted') AS repair,
           if(json_type(value) = 'ARRAY', json_extract(value, '$[*]'), [try_cast(value ->> '$' AS JSON)]) AS items
    FROM PARSED(status_messages) WHERE json_type(value) IN ('ARRAY', 'VARCHAR')
),
unwrapped AS (SELECT *, unnest(range(len(items)))::INT AS item_index, unnest(items) AS item FROM wrapped)
SELECT partition_no, msg_offset, item_index, repair, item ->> 'device_id' AS device_id,
       AS_TIME(raw_time) AS "timestamp", item ->> 'status' AS status
FROM (SELECT *, item ->> 'timestamp' AS raw_time FROM unwrapped WHERE json_type(item) = 'OBJECT')
