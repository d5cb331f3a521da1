SELECT r.partition_no, r.msg_offset, a.id, a.device_name, a.manufacturer, a.model, a.description, a.location,
       a.battery_voltage, r."timestamp", r.status
FROM (FROM announcements QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_order DESC, item_index DESC) = 1) a
JOIN reports r ON r.device_id = a.id
