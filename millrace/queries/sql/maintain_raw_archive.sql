WITH backup AS (
    SELECT DISTINCT partition_no, msg_offset, struct_pack(us := epoch_us(msg_ts), ts_type, msg_key, msg_value) AS old
    FROM status_backup
),
live AS (
    SELECT partition_no, msg_offset, struct_pack(us := epoch_us(msg_ts), ts_type, msg_key, msg_value) AS new
    FROM status_messages
)
SELECT partition_no, msg_offset, make_timestamp(kept.us)::DATE AS archive_day, make_timestamp(kept.us) AS msg_ts,
       kept.ts_type, kept.msg_key, kept.msg_value,
       CASE WHEN old IS NULL THEN 'added' WHEN kept IS DISTINCT FROM old THEN 'replaced' ELSE 'kept' END AS action
FROM (SELECT *, coalesce(new, old) AS kept FROM backup FULL JOIN live USING (partition_no, msg_offset))
