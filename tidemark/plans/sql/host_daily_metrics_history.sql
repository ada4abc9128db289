-- Each version recounted from all hits known by its day.
WITH h AS (SELECT host, CAST(event_time AS DATE) AS date, CAST(received_at AS DATE) AS known, user_id
           FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT DISTINCT host, date, known FROM h)
SELECT v.host AS host_name, v.date, v.known AS valid_from,
       (SELECT MIN(n.known) - 1 FROM v n WHERE n.host = v.host AND n.date = v.date AND n.known > v.known) AS valid_to,
       COUNT(*) AS site_hits, COUNT(DISTINCT user_id) AS unique_visitors
FROM v JOIN h ON h.host = v.host AND h.date = v.date AND h.known <= v.known
GROUP BY v.host, v.date, v.known
