WITH archived AS (
    SELECT partition_no, msg_offset, count(*) AS copies, any_value((msg_ts, msg_key, msg_value)) AS exported
    FROM status_archive GROUP BY ALL
),
live AS (
    SELECT partition_no, msg_offset, (msg_ts, msg_key, msg_value) AS sent FROM status_messages m
    WHERE coalesce(msg_offset <= (SELECT max(msg_offset) FROM archived a WHERE a.partition_no = m.partition_no), true)
)
SELECT partition_no, count(copies) AS archived, (coalesce(sum(copies), 0) - count(copies))::BIGINT AS repeats,
       count(*) FILTER (sent IS NOT DISTINCT FROM exported) AS confirmed,
       count(copies) FILTER (sent IS NOT NULL AND sent IS DISTINCT FROM exported) AS altered,
       count(*) FILTER (copies IS NULL) AS missing,
       coalesce(min(msg_offset) FILTER (sent IS NOT NULL AND sent IS DISTINCT FROM exported), max(msg_offset) + 1)
           AS keep_from
FROM archived FULL JOIN live USING (partition_no, msg_offset)
GROUP BY partition_no
