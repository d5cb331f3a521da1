SELECT time_bucket(INTERVAL 15 MINUTES, "timestamp") - to_minutes(back) AS window_start, model, count(*) AS readings,
       min(battery_voltage) AS min_voltage, avg(battery_voltage) AS mean_voltage, max(battery_voltage) AS max_voltage
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM readings)
WHERE "timestamp" IS NOT NULL AND isfinite(battery_voltage)
GROUP BY ALL
