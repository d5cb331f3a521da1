SELECT b.partition_no, b.msg_offset, b.id, if(e.image IS NULL, 'after_removal', 'mismatch') AS problem,
       e.partition_no AS previous_partition, e.msg_offset AS previous_offset
FROM before_images b JOIN key_events e ON e.id = b.id AND e.log_order < b.log_order
WHERE b.has_values
QUALIFY row_number() OVER (PARTITION BY b.log_order ORDER BY e.log_order DESC) = 1 AND e.image IS DISTINCT FROM b.image
