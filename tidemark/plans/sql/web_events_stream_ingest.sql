-- Distinct rows with an event time.
SELECT DISTINCT * FROM web_events WHERE event_time IS NOT NULL
