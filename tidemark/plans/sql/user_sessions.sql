-- Visits by numbering every hit: a running count of pauses over 30 minutes.
WITH h AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT *, row_number() OVER w AS n, event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE AS pause
      FROM h WINDOW w AS (PARTITION BY user_id ORDER BY event_time, url)),
v AS (SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY user_id ORDER BY n) AS visit FROM p)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS hits,
       arg_min(url, n) AS entry_url, arg_max(url, n) AS exit_url
FROM v GROUP BY user_id, visit
