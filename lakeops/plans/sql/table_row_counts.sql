-- Row count of every table.
SELECT 'pos_feed' AS tabla, count(*)::BIGINT AS filas FROM pos_feed
UNION ALL SELECT 'web_feed', count(*) FROM web_feed
UNION ALL SELECT 'fleet_feed', count(*) FROM fleet_feed
UNION ALL SELECT 'db_connections', count(*) FROM db_connections
UNION ALL SELECT 'health_counters', count(*) FROM health_counters
UNION ALL SELECT 'query_log', count(*) FROM query_log
UNION ALL SELECT 'query_fixes', count(*) FROM query_fixes
UNION ALL SELECT 'tx_log', count(*) FROM tx_log
UNION ALL SELECT 'deadlock_events', count(*) FROM deadlock_events
UNION ALL SELECT 'backup_history', count(*) FROM backup_history
UNION ALL SELECT 'lag_samples', count(*) FROM lag_samples
UNION ALL SELECT 'alert_log', count(*) FROM alert_log
