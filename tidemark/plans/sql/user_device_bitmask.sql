-- Per user and browser, the sum of 2^(31 - age) over the window's active days, zero masks dropped.
WITH h AS (
    SELECT DISTINCT user_id, device_id, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND device_id IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
),
b AS (SELECT DISTINCT device_id, browser_type FROM devices WHERE browser_type IS NOT NULL),
ub AS (SELECT DISTINCT h.user_id, b.browser_type, h.d FROM h JOIN b USING (device_id)),
firsts AS (SELECT user_id, MIN(d) AS f FROM ub GROUP BY user_id),
cal AS (
    SELECT CAST(unnest(generate_series(DATE '2022-12-31', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS date
),
snap_b AS (
    SELECT x.user_id, c.date, ub.browser_type, list(ub.d ORDER BY ub.d) AS days
    FROM firsts x JOIN cal c ON c.date >= x.f
    JOIN ub ON ub.user_id = x.user_id AND ub.d <= c.date
    GROUP BY x.user_id, c.date, ub.browser_type
),
m AS (
    SELECT user_id, browser_type,
           CAST(SUM(CASE WHEN d >= DATE '2023-01-01' THEN CAST(pow(2, 31 - (DATE '2023-01-31' - d)) AS BIGINT) ELSE 0 END) AS BIGINT) AS mask
    FROM ub GROUP BY user_id, browser_type
)
SELECT user_id, browser_type, mask AS activity_mask, lpad(bin(mask), 32, '0') AS activity_bits,
       CAST(bit_count(mask) AS INTEGER) AS active_days
FROM m WHERE mask <> 0
