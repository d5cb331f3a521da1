SELECT partition_no, lag(msg_offset) OVER w + 1 AS first_lost, msg_offset - 1 AS last_lost,
       msg_offset - first_lost AS lost, lag(msg_ts) OVER w AS before_ts, msg_ts AS after_ts
FROM change_messages
WINDOW w AS (PARTITION BY partition_no ORDER BY msg_offset)
QUALIFY lost > 0
