-- Transactions that ended in a deadlock.
SELECT id, db_id, session, operacion, inicio, fin, wait_time
FROM tx_log WHERE lock_type = 'DEADLOCK'
