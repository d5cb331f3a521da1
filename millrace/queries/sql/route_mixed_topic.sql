SELECT partition_no, msg_offset,
       CASE WHEN json_type(doc, '$.payload') = 'ARRAY' THEN 'readings'
            WHEN 'OBJECT' IN (json_type(doc, '$.payload.before'), json_type(doc, '$.payload.after')) THEN 'changes'
            WHEN json_type(doc, '$.status') != 'NULL' THEN 'status'
            WHEN json_type(doc, '$.device_id') != 'NULL' THEN 'registrations'
            ELSE 'other' END AS route,
       msg_key AS key, msg_value AS value
FROM PARSED(mixed_messages)
