SELECT partition_no, msg_offset, item_index, len(items)::INT AS list_size,
       id, device_name, "timestamp", manufacturer, model, description, location, battery_voltage
FROM list_messages m LEFT JOIN readings USING (partition_no, msg_offset)
WHERE m.source = 'reading_batches'
