-- The 2023-01-15 snapshot: each user's active days up to that date, oldest first.
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-15'
)
SELECT user_id, list(d ORDER BY d) AS dates_active, DATE '2023-01-15' AS date
FROM active
GROUP BY user_id
