-- Distinct (user, day) pairs with a hit in the date-list range.
SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date
FROM web_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
