SELECT device_id, msg_ts AS last_seen, lead(msg_ts) OVER (PARTITION BY device_id ORDER BY msg_ts) AS back_at
FROM reports WHERE device_id IS NOT NULL
QUALIFY coalesce(back_at, (FROM status_clock)) > last_seen + INTERVAL 48 HOURS
