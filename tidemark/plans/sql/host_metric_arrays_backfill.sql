-- Per host active in January, 31 slots of hits and of distinct visitors.
WITH h AS (
    SELECT host AS host_name, CAST(event_time AS DATE) AS d, COUNT(*) AS n, COUNT(DISTINCT user_id) AS v
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
    GROUP BY 1, 2
),
hosts AS (SELECT DISTINCT host_name FROM h),
slots AS (SELECT unnest(range(1, 32)) AS i)
SELECT x.host_name, DATE '2023-01-01' AS month_start,
       'site_hits' AS metric_name_hits, list(CAST(COALESCE(h.n, 0) AS DOUBLE) ORDER BY s.i) AS metric_array_hit,
       'unique_visitors' AS metric_name_unique_visitors,
       list(CAST(COALESCE(h.v, 0) AS DOUBLE) ORDER BY s.i) AS metric_array_unique_visitors
FROM hosts x CROSS JOIN slots s
LEFT JOIN h ON h.host_name = x.host_name AND h.d = DATE '2023-01-01' + CAST(s.i - 1 AS INTEGER)
GROUP BY x.host_name
