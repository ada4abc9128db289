-- Count of rows breaking each rule; repeated rows are the surplus over distinct rows.
SELECT 'event_time_null' AS rule, COUNT(*) AS violations FROM web_events WHERE event_time IS NULL
UNION ALL SELECT 'host_null', COUNT(*) FROM web_events WHERE host IS NULL
UNION ALL SELECT 'user_id_null', COUNT(*) FROM web_events WHERE user_id IS NULL
UNION ALL SELECT 'device_id_null', COUNT(*) FROM web_events WHERE device_id IS NULL
UNION ALL SELECT 'device_unregistered', COUNT(*) FROM web_events w
    WHERE device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = w.device_id)
UNION ALL SELECT 'received_before_event', COUNT(*) FROM web_events WHERE received_at < event_time
UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM web_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_events))
