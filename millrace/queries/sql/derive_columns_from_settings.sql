-- Unicode's upper case of ß is SS, whereas DuckDB maps one character to one.
SELECT partition_no, msg_offset, nullif(upper(replace(trim(device_id, ' '), 'ß', 'SS')), '') AS device_key, state,
       "timestamp"::DATE AS event_day, state = 'fault' AS is_fault
FROM status_messages LEFT JOIN reports USING (partition_no, msg_offset)
