WITH kept AS (
    SELECT *, max("timestamp") OVER (PARTITION BY id) AS newest_time FROM after_images WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_order DESC) = 1
)
FROM (
    SELECT id, CASE WHEN EXISTS (FROM key_events e WHERE e.id = kept.id AND e.log_order > kept.log_order) THEN 'removed'
                    WHEN "timestamp" < newest_time THEN 'stale' END AS problem,
           partition_no, msg_offset, "timestamp" AS kept_time, newest_time
    FROM kept
)
WHERE problem IS NOT NULL
