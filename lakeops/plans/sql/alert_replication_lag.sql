-- Replication-lag rule: the newest poll of the whole table above 10 seconds.
WITH newest AS (SELECT lag_seconds AS value FROM lag_samples ORDER BY captured_at DESC, id DESC LIMIT 1)
SELECT 4::BIGINT AS rule_id, NULL::BIGINT AS db_id, NULL::VARCHAR AS engine_name, value,
       'replication_lag_sec > 10.0' AS condition_text, printf('replication lag seconds: %.2f', value) AS message
FROM newest WHERE value > 10
