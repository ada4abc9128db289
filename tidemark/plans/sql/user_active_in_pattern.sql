-- Active days shared by each user's aligned mask and the fixed day pattern.
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
),
pattern AS (
    SELECT 31 - (i - 1) AS bit
    FROM (SELECT unnest(range(1, 33)) AS i)
    WHERE substr('01100000000000100001010000110000', i, 1) = '1'
),
hits AS (
    SELECT a.user_id, COUNT(p.bit) AS n
    FROM active a LEFT JOIN pattern p
      ON a.d >= DATE '2023-01-01' AND p.bit = 31 - (DATE '2023-01-31' - a.d)
    GROUP BY a.user_id
)
SELECT user_id, CAST(n AS INTEGER) AS matched_days, n > 0 AS active_in_pattern FROM hits
