-- Distinct rows over all seven columns.
SELECT DISTINCT * FROM web_events
