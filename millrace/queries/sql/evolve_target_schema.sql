SELECT *, member NOT IN ('device_id', 'device_name', 'manufacturer', 'model', 'description', 'location') AS added
FROM (
    SELECT partition_no, msg_offset, unnest(json_keys(object)) AS member, unnest(object ->> '$.*') AS value
    FROM registrations
)
WHERE value IS NOT NULL
