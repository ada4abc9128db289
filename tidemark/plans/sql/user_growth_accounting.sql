-- Growth states from self-joins of the active days over a calendar.
WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events
    WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2022-12-31' AND DATE '2023-01-31'
),
cal AS (SELECT CAST(unnest(generate_series(DATE '2022-12-31', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS date),
s AS (SELECT user_id, date, MIN(d) AS first_active_date, MAX(d) AS last_active_date,
             bool_or(d = date) AS today, bool_or(d = date - 1) AS yesterday
      FROM cal JOIN active ON d <= date GROUP BY user_id, date)
SELECT user_id, date, first_active_date, last_active_date,
       CASE WHEN date = first_active_date THEN 'new' WHEN today AND yesterday THEN 'retained'
            WHEN today THEN 'resurrected' WHEN yesterday THEN 'churned' ELSE 'stale' END AS state
FROM s
