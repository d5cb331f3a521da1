WITH origins AS (
    SELECT partition_no, msg_offset, doc ->> '$.payload.source.db' AS source_db,
           doc ->> '$.payload.source.table' AS source_table
    FROM change_messages
)
SELECT source_db, source_table, image.*
FROM key_events JOIN origins USING (partition_no, msg_offset)
WHERE source_db IS NOT NULL AND source_table IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_db, source_table, id ORDER BY log_order DESC) = 1 AND image IS NOT NULL
