SELECT id AS key, json_merge_patch('{}', json_object(
    'id', id, 'device_name', device_name, 'timestamp', strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ'),
    'manufacturer', manufacturer, 'model', model, 'description', description, 'location', location,
    'battery_voltage', if(isfinite(battery_voltage), to_json(battery_voltage), to_json(to_json(battery_voltage) || ''))
    ))::TEXT AS value
FROM readings
