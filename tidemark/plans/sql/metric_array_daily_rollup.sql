-- Users' hits on each of January 1 to 4, summed per day.
WITH h AS (
    SELECT user_id, CAST(event_time AS DATE) AS d, COUNT(*) AS n
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-4'
    GROUP BY 1, 2
),
u AS (SELECT DISTINCT user_id FROM h),
slots AS (SELECT unnest(range(1, 4 + 1)) AS i)
SELECT 'site_hits' AS metric_name, DATE '2023-01-01' + CAST(s.i - 1 AS INTEGER) AS date,
       CAST(SUM(COALESCE(h.n, 0)) AS DOUBLE) AS value
FROM u CROSS JOIN slots s
LEFT JOIN h ON h.user_id = u.user_id AND h.d = DATE '2023-01-01' + CAST(s.i - 1 AS INTEGER)
GROUP BY s.i
