SELECT id, device_name, "timestamp", manufacturer, model, description, location,
       if(json_type(object, '$.battery_voltage') = 'VARCHAR', NULL, battery_voltage) AS battery_voltage
FROM after_images WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_order DESC) = 1
