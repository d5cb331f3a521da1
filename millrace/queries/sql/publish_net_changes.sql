SELECT id, CASE WHEN old.image IS NULL THEN 'c' WHEN new.image IS NULL THEN 'd' ELSE 'u' END AS op,
       new.image.device_name, new.image."timestamp", new.image.manufacturer, new.image.model, new.image.description,
       new.image.location, new.image.battery_voltage
FROM (FROM key_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_order DESC) = 1) new
LEFT JOIN (FROM snapshot_and_events WHERE msg_ts IS NULL) old USING (id)
WHERE old.image IS DISTINCT FROM new.image
