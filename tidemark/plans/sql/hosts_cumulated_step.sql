-- The 2023-01-15 host snapshot.
WITH active AS (
    SELECT DISTINCT host AS host_name, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
),
cal AS (
    SELECT CAST(unnest(generate_series(DATE '2022-12-31', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT host_name, list(d ORDER BY d DESC) AS host_activity_datelist, DATE '2023-01-15' AS date
FROM active WHERE d <= DATE '2023-01-15'
GROUP BY host_name
