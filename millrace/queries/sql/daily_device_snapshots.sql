SELECT snapshot_day, image.*
FROM (SELECT DISTINCT msg_ts::DATE AS snapshot_day FROM change_messages)
JOIN snapshot_and_events e ON coalesce(e.msg_ts::DATE, DATE '0001-01-01') <= snapshot_day
QUALIFY row_number() OVER (PARTITION BY snapshot_day, e.id ORDER BY log_order DESC NULLS LAST) = 1 AND image IS NOT NULL
