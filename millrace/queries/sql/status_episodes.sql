WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY device_id ORDER BY "timestamp", log_order) AS starts
    FROM reports WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL AND state IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY "timestamp", log_order) AS episode_no
    FROM marked
)
SELECT device_id, episode_no, state, min("timestamp") AS started_at,
       lead(min("timestamp")) OVER (PARTITION BY device_id ORDER BY episode_no) AS ended_at, count(*) AS reports
FROM numbered GROUP BY device_id, episode_no, state
