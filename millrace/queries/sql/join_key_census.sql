SELECT id, count(*) FILTER (source = 'device_lists') AS announcements, count(*) - announcements AS reports,
       announcements * reports AS pairs,
       CASE WHEN pairs > 0 THEN 'both' WHEN reports > 0 THEN 'reported_only' ELSE 'announced_only' END AS side
FROM records WHERE source IN ('device_lists', 'status_messages') AND id IS NOT NULL
GROUP BY id
