-- Hits per user and day received before 00:00 of the third day after the hit's day.
SELECT user_id, CAST(event_time AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS hits
FROM web_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  AND received_at < CAST(CAST(event_time AS DATE) + 3 AS TIMESTAMP)
GROUP BY 1, 2
