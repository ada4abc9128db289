-- Sum of 2^(31 - age) over each host's active days in the 31-day window.
WITH active AS (
    SELECT DISTINCT host AS host_name, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
),
masks AS (
    SELECT host_name,
           CAST(COALESCE(SUM(CASE WHEN d >= DATE '2023-01-01'
                                  THEN CAST(pow(2, 31 - (DATE '2023-01-31' - d)) AS BIGINT) END), 0) AS BIGINT) AS m
    FROM active GROUP BY host_name
)
SELECT host_name, m AS activity_mask, lpad(bin(m), 32, '0') AS activity_bits,
       CAST(bit_count(m) AS INTEGER) AS active_days, bit_count(m) > 0 AS dim_is_active
FROM masks
