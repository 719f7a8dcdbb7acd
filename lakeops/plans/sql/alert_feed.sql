-- The 50 newest unresolved alerts with their rule code.
SELECT id, rule_id,
       CASE rule_id WHEN 1 THEN 'CPU_HIGH' WHEN 2 THEN 'DEADLOCKS' WHEN 3 THEN 'BACKUP_FAIL' WHEN 4 THEN 'REPL_LAG'
                    WHEN 5 THEN 'DISK_PRESSURE' WHEN 6 THEN 'CONN_PRESSURE' END AS rule_code,
       db_id, severity, status, triggered_at
FROM alert_log WHERE status <> 'RESOLVED'
ORDER BY triggered_at DESC, id DESC LIMIT 50
