SELECT id, device_name, "timestamp", manufacturer, model, description, location, battery_voltage FROM readings
