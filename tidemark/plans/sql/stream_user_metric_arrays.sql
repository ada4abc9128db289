-- Per user and month with an on-time hit, slots from the 1st through the month's last closed day.
WITH h AS (
    SELECT user_id, CAST(event_time AS DATE) AS d, COUNT(*) AS n
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND received_at < CAST(CAST(event_time AS DATE) + 3 AS TIMESTAMP)
    GROUP BY 1, 2
),
months AS (
    SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS month_start FROM h
),
lengths AS (
    SELECT month_start,
           day(least((SELECT MAX(d) FROM h), CAST(month_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE))) AS n_slots
    FROM months
),
users AS (SELECT DISTINCT user_id, CAST(date_trunc('month', d) AS DATE) AS month_start FROM h),
slots AS (
    SELECT u.user_id, u.month_start, s.i
    FROM users u JOIN lengths l USING (month_start)
    JOIN (SELECT unnest(range(1, 32)) AS i) s ON s.i <= l.n_slots
)
SELECT s.user_id, s.month_start, 'site_hits' AS metric_name,
       list(CAST(COALESCE(h.n, 0) AS DOUBLE) ORDER BY s.i) AS metric_array
FROM slots s LEFT JOIN h ON h.user_id = s.user_id AND h.d = s.month_start + CAST(s.i - 1 AS INTEGER)
GROUP BY s.user_id, s.month_start
