-- Weekly cohorts by first active Monday-week, counted per later week.
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS wk
    FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohort AS (SELECT user_id, MIN(wk) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT c.cohort_week,
       CAST((a.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(COUNT(*) AS BIGINT) AS active_users,
       CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN cohort c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
