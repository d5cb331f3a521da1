SELECT partition_no, msg_offset, device_id, "timestamp", status, d.id IS NOT NULL AS known,
       d.device_name, d.manufacturer, d.model, d.device_location AS location
FROM reports LEFT JOIN device_snapshot d ON d.id = device_id
