-- Per host and snapshot date, active days so far, newest first.
WITH active AS (
    SELECT DISTINCT host AS host_name, CAST(event_time AS DATE) AS d
    FROM web_events
    WHERE host IS NOT NULL AND event_time IS NOT NULL
      AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
),
cal AS (
    SELECT CAST(unnest(generate_series(DATE '2022-12-31', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT a.host_name, list(a.d ORDER BY a.d DESC) AS host_activity_datelist, c.date
FROM cal c JOIN active a ON a.d <= c.date
GROUP BY a.host_name, c.date
