-- Unpadded arrays run from the first active day through January 31: length 32 minus its day of month.
WITH f AS (
    SELECT user_id, MIN(CAST(event_time AS DATE)) AS first_day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
    GROUP BY user_id
)
SELECT CAST(32 - day(first_day) AS INTEGER) AS array_length, CAST(COUNT(*) AS BIGINT) AS arrays
FROM f GROUP BY 1
