SELECT date_trunc('hour', "timestamp") AS hour_start, d.device_location AS location, state, count(*) AS reports
FROM reports LEFT JOIN device_snapshot d ON d.id = device_id
WHERE "timestamp" IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
