SELECT id, device_name, "timestamp", manufacturer, model, description, location, battery_voltage
FROM readings WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC NULLS LAST, log_order DESC, item_index DESC) = 1
