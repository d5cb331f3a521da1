-- The first low reading after each recovery, and the first of all.
SELECT partition_no, msg_offset, item_index, id, "timestamp", battery_voltage
FROM (
    SELECT *,
           count(*) FILTER (battery_voltage >= 12) OVER (PARTITION BY id ORDER BY log_order, item_index) AS recoveries
    FROM readings WHERE id IS NOT NULL AND isfinite(battery_voltage)
)
WHERE battery_voltage < 11.5
QUALIFY row_number() OVER (PARTITION BY id, recoveries ORDER BY log_order, item_index) = 1
