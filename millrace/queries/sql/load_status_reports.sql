SELECT partition_no, msg_offset, msg_ts, device_id, "timestamp", status FROM reports
