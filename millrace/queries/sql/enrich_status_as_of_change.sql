SELECT r.partition_no, r.msg_offset, device_id, r."timestamp", status,
       CASE WHEN e.id IS NULL THEN 'unknown' WHEN e.msg_ts IS NULL THEN 'snapshot'
            WHEN image IS NULL THEN 'removed' ELSE 'change' END AS basis,
       image.device_name, image.model, image.location
FROM reports r
LEFT JOIN snapshot_and_events e ON e.id = device_id AND coalesce(e.msg_ts, TIMESTAMP '0001-01-01') <= r."timestamp"
WHERE device_id IS NOT NULL AND r."timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.log_order ORDER BY e.log_order DESC NULLS LAST) = 1
