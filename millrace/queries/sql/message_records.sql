-- The records that the topics carry, as common table expressions for the other statements.
flat_messages AS NOT MATERIALIZED (FROM PARSED(device_messages) UNION ALL FROM PARSED(status_messages)),
list_messages AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_type(doc, '$.payload') = 'ARRAY'
                    AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.payload[*]'))
                   THEN json_extract(doc, '$.payload[*]') END AS items
    FROM (FROM PARSED(reading_batches) UNION ALL FROM PARSED(device_lists))
),
change_messages AS (FROM PARSED(device_changes)),
messages AS (FROM flat_messages UNION ALL BY NAME FROM list_messages UNION ALL BY NAME FROM change_messages),
objects AS NOT MATERIALIZED (
    SELECT source, partition_no, msg_offset, msg_ts, log_order, 0 AS item_index, 'record' AS role, doc AS object
    FROM flat_messages WHERE doc IS NOT NULL
    UNION ALL
    SELECT source, partition_no, msg_offset, msg_ts, log_order, unnest(range(len(items)))::INT, 'record', unnest(items)
    FROM list_messages
    UNION ALL
    SELECT source, partition_no, msg_offset, msg_ts, log_order, 0, 'record', doc -> '$.payload.after'
    FROM change_messages WHERE json_type(doc, '$.payload.after') = 'OBJECT'
    UNION ALL
    SELECT source, partition_no, msg_offset, msg_ts, log_order, 0, 'before', doc -> '$.payload.before'
    FROM change_messages WHERE json_type(doc, '$.payload.before') = 'OBJECT'
),
records AS NOT MATERIALIZED (
    SELECT *, AS_TIME(raw_time) AS "timestamp", AS_NUMBER(raw_voltage) AS battery_voltage,
           nullif(lower(trim(status, ' ')), '') AS state
    FROM (
        SELECT *, if(source IN ('device_lists', 'device_changes'), object ->> 'id', object ->> 'device_id') AS id,
               object ->> 'device_name' AS device_name, object ->> 'manufacturer' AS manufacturer,
               object ->> 'model' AS model, object ->> 'description' AS description, object ->> 'location' AS location,
               object ->> 'status' AS status, object ->> 'timestamp' AS raw_time,
               object ->> 'battery_voltage' AS raw_voltage
        FROM objects
    )
),
registrations AS (SELECT *, id AS device_id FROM records WHERE source = 'device_messages'),
reports AS (SELECT * RENAME (id AS device_id) FROM records WHERE source = 'status_messages'),
readings AS (FROM records WHERE source = 'reading_batches'),
announcements AS (FROM records WHERE source = 'device_lists'),
images AS (
    SELECT *, struct_pack(id, device_name, "timestamp", manufacturer, model, description, location, battery_voltage)
                  AS image,
           coalesce(device_name, "timestamp"::TEXT, manufacturer, model, description, location, battery_voltage::TEXT)
               IS NOT NULL AS has_values
    FROM records WHERE source = 'device_changes'
),
after_images AS (FROM images WHERE role = 'record'),
before_images AS (FROM images WHERE role = 'before'),
-- What changes do to ids; a removal has no image.
key_events AS (
    SELECT id, partition_no, msg_offset, msg_ts, log_order, image FROM after_images WHERE id IS NOT NULL
    UNION ALL
    SELECT id, partition_no, msg_offset, msg_ts, log_order, NULL
    FROM before_images ANTI JOIN after_images USING (partition_no, msg_offset, id) WHERE id IS NOT NULL
),
snapshot_and_events AS (
    SELECT id, msg_ts, log_order, image FROM key_events
    UNION ALL
    SELECT id, NULL, NULL, struct_pack(id, device_name, "timestamp" := make_timestamp(epoch_us(device_ts)),
                                       manufacturer, model, description, location := device_location, battery_voltage)
    FROM device_snapshot
),
current_devices AS (
    SELECT image.* FROM snapshot_and_events
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_order DESC NULLS LAST) = 1 AND image IS NOT NULL
),
pairs AS (
    SELECT a.id, a.device_name, a.manufacturer, a.model, a.description, a.location, a.battery_voltage,
           r."timestamp", r.status, a.msg_ts AS announced_at, r.msg_ts AS reported_at
    FROM announcements a JOIN reports r ON r.device_id = a.id
),
status_clock AS (SELECT make_timestamp(epoch_us(max(msg_ts))) FROM status_messages)
