SELECT id, image.* EXCLUDE (id), deleted, changed_at
FROM (
    SELECT id, arg_max(image, log_order) FILTER (image IS NOT NULL) AS image,
           arg_max(image IS NULL, log_order) AS deleted, max(msg_ts) AS changed_at
    FROM key_events GROUP BY id
)
