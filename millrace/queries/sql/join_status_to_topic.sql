SELECT id AS key, json_merge_patch('{}', json_object(
    'id', id, 'device_name', device_name, 'manufacturer', manufacturer, 'model', model, 'description', description,
    'location', location,
    'battery_voltage', if(isfinite(battery_voltage), to_json(battery_voltage), to_json(to_json(battery_voltage) || '')),
    'timestamp', strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'), 'status', status))::TEXT AS value
FROM pairs
