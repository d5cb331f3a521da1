SELECT partition_no, msg_offset, msg_ts, doc ->> 'device_id' AS device_id, AS_TIME(raw_time) AS "timestamp",
       doc ->> 'status' AS status, 'archive' AS origin
FROM (SELECT DISTINCT ON (partition_no, msg_offset) *, doc ->> 'timestamp' AS raw_time FROM PARSED(status_archive))
WHERE doc IS NOT NULL
UNION ALL
SELECT partition_no, msg_offset, msg_ts, device_id, "timestamp", status, 'live'
FROM reports ANTI JOIN status_archive USING (partition_no, msg_offset)
