-- Hits from each user's first active day of January through January 4.
WITH h AS (
    SELECT user_id, CAST(event_time AS DATE) AS d, COUNT(*) AS n
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-4'
    GROUP BY 1, 2
),
u AS (SELECT DISTINCT user_id FROM h),
slots AS (SELECT unnest(range(1, 4 + 1)) AS i),
f AS (SELECT user_id, MIN(d) AS first_day FROM h GROUP BY user_id)
SELECT f.user_id, DATE '2023-01-01' AS month_start, 'site_hits' AS metric_name,
       list(CAST(COALESCE(h.n, 0) AS DOUBLE) ORDER BY s.i) AS metric_array
FROM f JOIN slots s ON DATE '2023-01-01' + CAST(s.i - 1 AS INTEGER) >= f.first_day
LEFT JOIN h ON h.user_id = f.user_id AND h.d = DATE '2023-01-01' + CAST(s.i - 1 AS INTEGER)
GROUP BY f.user_id
