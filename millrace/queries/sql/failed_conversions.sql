SELECT partition_no, msg_offset, item_index, 'timestamp' AS member, id, raw_time AS raw_text
FROM readings WHERE raw_time IS NOT NULL AND "timestamp" IS NULL
UNION ALL
SELECT partition_no, msg_offset, item_index, 'battery_voltage', id, raw_voltage
FROM readings WHERE raw_voltage IS NOT NULL AND battery_voltage IS NULL
