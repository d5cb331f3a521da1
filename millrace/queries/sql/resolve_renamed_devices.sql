WITH RECURSIVE renames AS (
    SELECT b.id AS old_id, a.id AS new_id, a.msg_ts, a.log_order
    FROM before_images b JOIN after_images a USING (partition_no, msg_offset) WHERE a.id != b.id
),
links (id, relative) AS (SELECT old_id, new_id FROM renames UNION SELECT new_id, old_id FROM renames),
relatives (id, relative) AS (
    FROM links UNION SELECT r.id, l.relative FROM relatives r JOIN links l ON l.id = r.relative
)
SELECT id, arg_max(new_id, log_order) AS latest_id, max(msg_ts) AS renamed_at, count(DISTINCT relative) AS family_size
FROM relatives LEFT JOIN renames ON new_id = relative
GROUP BY id
