-- Sum of 2^(32 - age) over the window's active days, kept modulo 2^32.
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
),
masks AS (
    SELECT user_id,
           CAST(COALESCE(SUM(CASE WHEN d >= DATE '2023-01-01'
                                  THEN CAST(pow(2, 32 - (DATE '2023-01-31' - d)) AS BIGINT) END), 0) % 4294967296 AS BIGINT) AS m
    FROM active GROUP BY user_id
)
SELECT user_id, m AS activity_mask,
       lpad(bin(m), 32, '0') AS activity_bits,
       CAST(bit_count(m) AS INTEGER) AS active_days,
       bit_count(m) > 0 AS dim_is_active
FROM masks
