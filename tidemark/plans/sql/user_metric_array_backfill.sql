-- 31 slots per user active in January: hits per day, 0 when idle.
WITH h AS (
    SELECT user_id, CAST(event_time AS DATE) AS d, COUNT(*) AS n
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
    GROUP BY 1, 2
),
u AS (SELECT DISTINCT user_id FROM h),
slots AS (SELECT unnest(range(1, 31 + 1)) AS i)
SELECT u.user_id, DATE '2023-01-01' AS month_start, 'site_hits' AS metric_name,
       list(CAST(COALESCE(h.n, 0) AS DOUBLE) ORDER BY s.i) AS metric_array
FROM u CROSS JOIN slots s
LEFT JOIN h ON h.user_id = u.user_id AND h.d = DATE '2023-01-01' + CAST(s.i - 1 AS INTEGER)
GROUP BY u.user_id
