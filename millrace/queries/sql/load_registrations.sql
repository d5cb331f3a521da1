SELECT device_id, device_name, manufacturer, model, description, location
FROM device_messages LEFT JOIN registrations USING (partition_no, msg_offset)
