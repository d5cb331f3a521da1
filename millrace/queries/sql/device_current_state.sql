SELECT * FROM (
    SELECT DISTINCT id FROM records
    WHERE source IN ('device_messages', 'reading_batches', 'status_messages') AND id IS NOT NULL
)
LEFT JOIN (
    SELECT DISTINCT ON (id) id, device_name, model, location FROM registrations ORDER BY log_order DESC
) USING (id)
LEFT JOIN (
    SELECT DISTINCT ON (id) id, battery_voltage, "timestamp" AS voltage_at FROM readings
    WHERE voltage_at IS NOT NULL AND isfinite(battery_voltage) ORDER BY voltage_at DESC, log_order DESC, item_index DESC
) USING (id)
LEFT JOIN (
    SELECT DISTINCT ON (device_id) device_id AS id, status, "timestamp" AS status_at FROM reports
    WHERE status_at IS NOT NULL AND status IS NOT NULL ORDER BY status_at DESC, log_order DESC
) USING (id)
