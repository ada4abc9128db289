-- Steps between sections: every hit looks back and forward within its numbered visit.
WITH h AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT *, row_number() OVER w AS n, event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE AS pause,
             COALESCE(string_split(regexp_replace(url, '[?#](.|\n)*', ''), '/')[2], '') AS section
      FROM h WINDOW w AS (PARTITION BY user_id ORDER BY event_time, url)),
v AS (SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY user_id ORDER BY n) AS visit FROM p),
s AS (SELECT user_id, section, lag(section) OVER w AS before, lead(n) OVER w AS next
      FROM v WINDOW w AS (PARTITION BY user_id, visit ORDER BY n)),
steps AS (SELECT user_id, before AS from_section, section AS to_section FROM s
          UNION ALL SELECT user_id, section, NULL FROM s WHERE next IS NULL)
SELECT from_section, to_section, COUNT(*) AS steps, COUNT(DISTINCT user_id) AS users
FROM steps GROUP BY from_section, to_section
