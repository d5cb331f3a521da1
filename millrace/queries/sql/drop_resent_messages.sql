SELECT partition_no, msg_offset, r.msg_ts, device_id, "timestamp", status
FROM reports r JOIN status_messages USING (partition_no, msg_offset)
QUALIFY row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY log_order) = 1
