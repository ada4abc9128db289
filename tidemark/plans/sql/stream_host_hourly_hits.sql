-- Hits per host and clock hour received before the hour's end plus one hour.
SELECT host AS host_name, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, CAST(COUNT(*) AS BIGINT) AS hits
FROM web_events
WHERE host IS NOT NULL AND event_time IS NOT NULL
  AND received_at < date_trunc('hour', event_time) + INTERVAL 2 HOUR
GROUP BY 1, 2, 3
