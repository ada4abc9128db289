-- Hits per user and day.
SELECT user_id, CAST(event_time AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS hits
FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
