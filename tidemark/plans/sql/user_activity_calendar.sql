-- Users of the 2023-01-31 snapshot crossed with the 31-day window.
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
),
users AS (SELECT DISTINCT user_id FROM active),
win AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT u.user_id, w.day,
       a.d IS NOT NULL AS is_active,
       CASE WHEN a.d IS NOT NULL THEN CAST(pow(2, 31 - (DATE '2023-01-31' - w.day)) AS BIGINT) ELSE 0 END AS bit_weight
FROM users u CROSS JOIN win w
LEFT JOIN active a ON a.user_id = u.user_id AND a.d = w.day
