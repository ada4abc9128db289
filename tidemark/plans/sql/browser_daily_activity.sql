-- Hits left-joined to every distinct registered browser of their device.
WITH b AS (SELECT DISTINCT device_id, browser_type FROM devices WHERE browser_type IS NOT NULL)
SELECT CAST(h.event_time AS DATE) AS date, b.browser_type,
       CAST(COUNT(*) AS BIGINT) AS hits, CAST(COUNT(DISTINCT h.user_id) AS BIGINT) AS users
FROM web_events h LEFT JOIN b ON h.device_id = b.device_id
WHERE h.event_time IS NOT NULL
GROUP BY 1, 2
