-- Every host day joined to its 28 days before; the medians by DuckDB's own aggregate.
WITH h AS (
    SELECT host AS host_name, CAST(event_time AS DATE) AS date, COUNT(*) AS n FROM web_events
    WHERE host IS NOT NULL AND event_time >= '2023-01-01' AND event_time < '2023-03-01' GROUP BY ALL
),
spine AS (
    SELECT host_name, CAST(unnest(generate_series(MIN(date), DATE '2023-02-28', INTERVAL 1 DAY)) AS DATE) AS date FROM h GROUP BY host_name
),
d AS (SELECT s.host_name, s.date, COALESCE(h.n, 0) AS n FROM spine s LEFT JOIN h USING (host_name, date)),
before AS (
    SELECT a.host_name, a.date, a.n, b.n AS earlier FROM d a JOIN d b ON a.host_name = b.host_name AND b.date BETWEEN a.date - 28 AND a.date - 1
),
usual AS (SELECT host_name, date, n, median(earlier) AS level FROM before GROUP BY ALL HAVING COUNT(*) = 28),
spread AS (
    SELECT u.host_name, u.date, u.n, u.level, greatest(median(abs(b.earlier - u.level)), 1) AS spread
    FROM usual u JOIN before b USING (host_name, date) GROUP BY ALL
)
SELECT host_name, date, n AS site_hits, level AS usual_hits, spread AS usual_spread,
       CASE WHEN n > level + 5 * spread THEN 'high' WHEN n < level - 5 * spread THEN 'low' END AS alert
FROM spread
