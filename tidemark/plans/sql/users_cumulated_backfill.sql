-- Every daily snapshot: a calendar joined to each user's active days up to the snapshot date.
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
),
cal AS (
    SELECT CAST(unnest(generate_series(DATE '2022-12-31', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT a.user_id, list(a.d ORDER BY a.d) AS dates_active, c.date
FROM cal c JOIN active a ON a.d <= c.date
GROUP BY a.user_id, c.date
