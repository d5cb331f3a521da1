SELECT partition_no, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'skipped' WHEN doc IS NULL THEN 'unreadable'
            WHEN device_id IS NULL THEN 'no_id' ELSE 'loaded' END AS outcome,
       device_id, device_name, manufacturer, model, description, location
FROM PARSED(device_messages)
LEFT JOIN (FROM registrations WHERE trim(device_id, ' ') != '') USING (partition_no, msg_offset)
