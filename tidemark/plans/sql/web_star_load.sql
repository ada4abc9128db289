-- Distinct hits with the first registration of their device.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY browser_type ASC NULLS LAST, browser_version_major ASC NULLS LAST,
                                 os_type ASC NULLS LAST, device_type ASC NULLS LAST) AS place
    FROM devices
)
SELECT CAST(w.event_time AS DATE) AS date, w.event_time, w.received_at, w.user_id,
       regexp_replace(translate(w.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.]$', '') AS host_name,
       regexp_extract(w.url, '^[^?#]*') AS page, w.referrer, w.device_id, r.browser_type, r.browser_version_major, r.os_type, r.device_type
FROM (SELECT DISTINCT * FROM web_events WHERE event_time IS NOT NULL) w LEFT JOIN r ON r.device_id = w.device_id AND r.place = 1
