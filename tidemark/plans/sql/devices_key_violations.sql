-- Device ids registered more than once, with their distinct registrations.
WITH n AS (SELECT device_id, COUNT(*) AS registrations FROM devices GROUP BY device_id HAVING COUNT(*) > 1),
m AS (SELECT device_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM devices) GROUP BY device_id)
SELECT device_id, CAST(registrations AS BIGINT) AS registrations, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       distinct_rows > 1 AS conflicting
FROM n JOIN m USING (device_id)
