SELECT msg_key AS key, msg_value AS value FROM mixed_messages
