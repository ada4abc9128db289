-- Every user's hits per day, split at 00:00 of the third day after it.
SELECT user_id, CAST(event_time AS DATE) AS date,
       COUNT(*) FILTER (received_at < CAST(CAST(event_time AS DATE) + 3 AS TIMESTAMP)) AS on_time_hits,
       COUNT(*) FILTER (received_at >= CAST(CAST(event_time AS DATE) + 3 AS TIMESTAMP)) AS late_hits,
       COUNT(*) AS hits
FROM web_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
