SELECT doc ->> '$.gateway.id' AS gateway_id,
       try_cast(regexp_extract(doc ->> '$.gateway.installed', '^\d{4}-\d\d-\d\d$') AS DATE) AS installed,
       CASE (doc -> '$.gateway.site.indoor')::TEXT WHEN 'true' THEN true WHEN 'false' THEN false END AS indoor,
       try_cast(regexp_extract((doc -> 'uptime_ms')::TEXT, '^-?\d+$') AS BIGINT) AS uptime_ms,
       id, "timestamp", sensor ->> 'kind' AS kind,
       try_cast((sensor -> 'level') || '' AS DECIMAL(9, 2)) AS level,
       try_cast(regexp_extract((sensor -> 'samples')::TEXT, '^-?\d+$') AS INT) AS samples
FROM (
    SELECT source, partition_no, msg_offset, id, "timestamp", unnest(json_extract(object, '$.sensors[*]')) AS sensor
    FROM readings WHERE list_has_all(['OBJECT', 'NULL'], json_type(object, '$.sensors[*]'))
) JOIN list_messages USING (source, partition_no, msg_offset)
