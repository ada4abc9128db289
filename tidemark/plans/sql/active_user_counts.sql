-- Distinct users over 1, 7 and 28 trailing days, by a range join of days to activity.
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
    FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
days AS (SELECT DISTINCT d AS date FROM active)
SELECT x.date,
       CAST(COUNT(DISTINCT a.user_id) FILTER (WHERE a.d = x.date) AS BIGINT) AS dau,
       CAST(COUNT(DISTINCT a.user_id) FILTER (WHERE a.d > x.date - 7) AS BIGINT) AS wau,
       CAST(COUNT(DISTINCT a.user_id) AS BIGINT) AS mau
FROM days x JOIN active a ON a.d <= x.date AND a.d > x.date - 28
GROUP BY x.date
