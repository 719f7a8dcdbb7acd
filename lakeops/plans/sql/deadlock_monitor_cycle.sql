-- Per database: deadlock transactions, those already recorded, and those a run adds.
SELECT t.db_id, count(*)::BIGINT AS deadlocks,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM deadlock_events e WHERE e.tx_log_id = t.id))::BIGINT AS already_recorded,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM deadlock_events e WHERE e.tx_log_id = t.id))::BIGINT AS added
FROM tx_log t WHERE t.lock_type = 'DEADLOCK' GROUP BY t.db_id
