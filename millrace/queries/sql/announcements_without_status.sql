SELECT partition_no, msg_offset, item_index, id, location, msg_ts AS announced_at,
       msg_ts + INTERVAL 24 HOURS AS deadline
FROM announcements a
ANTI JOIN reports r ON r.device_id = a.id AND r.msg_ts BETWEEN a.msg_ts AND a.msg_ts + INTERVAL 24 HOURS
WHERE id IS NOT NULL AND deadline < (FROM status_clock)
