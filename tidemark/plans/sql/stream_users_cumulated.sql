-- Snapshots from each user's first on-time active day through the last closed day.
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND received_at < CAST(CAST(event_time AS DATE) + 3 AS TIMESTAMP)
),
cal AS (
    SELECT CAST(unnest(generate_series((SELECT MIN(d) FROM active), (SELECT MAX(d) FROM active), INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT a.user_id, list(a.d ORDER BY a.d) AS dates_active, c.date
FROM cal c JOIN active a ON a.d <= c.date
GROUP BY a.user_id, c.date
