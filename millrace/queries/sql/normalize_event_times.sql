SELECT partition_no, msg_offset, raw_time,
       CASE WHEN raw_time IS NULL THEN 'missing' WHEN "timestamp" IS NULL THEN 'invalid'
            WHEN contains(raw_time, '-') THEN 'iso'
            WHEN length(raw_time) > 10 THEN 'epoch_ms' ELSE 'epoch_s' END AS form,
       "timestamp" AS event_time
FROM reports
