SELECT partition_no, msg_offset, msg_ts, msg_key, msg_value FROM change_messages WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_no, msg_key ORDER BY msg_offset DESC) = 1 AND msg_value IS NOT NULL
