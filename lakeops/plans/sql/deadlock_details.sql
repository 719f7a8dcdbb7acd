-- The 50 newest deadlock events with the victim's wait time.
SELECT e.id, e.db_id, e.tx_log_id, e.session_id, e.detected_at, e.resolution_action, t.wait_time
FROM deadlock_events e LEFT JOIN tx_log t ON t.id = e.tx_log_id
ORDER BY e.detected_at DESC, e.id DESC LIMIT 50
