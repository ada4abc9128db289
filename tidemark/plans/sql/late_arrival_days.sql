-- Hits received at or after the midnight ending their event day.
WITH h AS (
    SELECT CAST(event_time AS DATE) AS date, received_at,
           CAST(CAST(event_time AS DATE) + 1 AS TIMESTAMP) AS day_end
    FROM web_events WHERE event_time IS NOT NULL
)
SELECT date, CAST(COUNT(*) AS BIGINT) AS hits,
       CAST(COUNT(*) FILTER (WHERE received_at >= day_end) AS BIGINT) AS late_hits,
       CAST(MAX(CASE WHEN received_at >= day_end THEN date_diff('second', day_end, received_at) END) AS BIGINT) AS max_delay_seconds,
       COUNT(*) FILTER (WHERE received_at >= day_end) > 0 AS needs_rerun
FROM h GROUP BY date
