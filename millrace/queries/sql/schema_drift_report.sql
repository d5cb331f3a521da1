SELECT source, member,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM (
    SELECT source, msg_ts, unnest(json_keys(object)) AS member, unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE role = 'record'
)
WHERE NOT CASE
    WHEN member = 'id' THEN source IN ('device_lists', 'device_changes')
    WHEN member = 'device_id' THEN source NOT IN ('device_lists', 'device_changes')
    WHEN member = 'status' THEN source = 'status_messages'
    WHEN member = 'timestamp' THEN source NOT IN ('device_messages', 'device_lists')
    WHEN member = 'battery_voltage' THEN source NOT IN ('device_messages', 'status_messages')
    ELSE member IN ('device_name', 'manufacturer', 'model', 'description', 'location') AND source != 'status_messages'
END
GROUP BY ALL
