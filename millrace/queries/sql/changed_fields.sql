WITH texts AS (
    SELECT *, [id, device_name, raw_time, manufacturer, model, description, location, raw_voltage] AS texts FROM images
)
SELECT * EXCLUDE (has_old_values) FROM (
    SELECT partition_no, msg_offset,
           unnest(['id', 'device_name', 'timestamp', 'manufacturer', 'model', 'description', 'location',
                   'battery_voltage']) AS member,
           a.id, a.msg_ts AS changed_at, unnest(b.texts) AS old_value, unnest(a.texts) AS new_value,
           list_count(b.texts[2:]) > 0 AS has_old_values
    FROM texts b JOIN texts a USING (partition_no, msg_offset) WHERE b.role = 'before' AND a.role = 'record'
)
WHERE old_value IS DISTINCT FROM new_value AND (has_old_values OR member = 'id')
