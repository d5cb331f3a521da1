SELECT partition_no, msg_offset, msg_ts::DATE AS load_day, device_id, "timestamp", status,
       if(load_day = DATE '2025-03-12', object ->> 'signal_dbm', NULL) AS signal_dbm,
       if(load_day = DATE '2025-03-12', 2, 1) AS load_no
FROM reports
