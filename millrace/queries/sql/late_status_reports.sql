SELECT partition_no, msg_offset, device_id, "timestamp", max("timestamp") OVER earlier AS high_water,
       (epoch_us(high_water) - epoch_us("timestamp")) // 1000000 AS behind_seconds
FROM reports
WINDOW earlier AS (PARTITION BY partition_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY "timestamp" < high_water - INTERVAL 1 HOUR
