WITH turns AS (FROM key_events QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY id ORDER BY log_order))
SELECT image.*, (count(image) OVER w)::INT AS version_no, msg_ts AS valid_from, lead(msg_ts) OVER w AS valid_to,
       partition_no, msg_offset
FROM turns
WINDOW w AS (PARTITION BY turns.id ORDER BY log_order)
QUALIFY image IS NOT NULL
