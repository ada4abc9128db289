-- Hits and distinct non-NULL visitors per host and day.
SELECT host AS host_name, CAST(event_time AS DATE) AS date,
       CAST(COUNT(*) AS BIGINT) AS site_hits, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS unique_visitors
FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
