SELECT partition_no, msg_offset, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text,
       if(msg_key IS NULL, NULL, key_text IS NOT NULL) AS key_valid,
       if(msg_value IS NULL, NULL, value_text IS NOT NULL) AS value_valid,
       octet_length(msg_value)::INT AS value_bytes, length(value_text)::INT AS value_chars
FROM mixed_messages
