-- The 100 newest transactions.
SELECT id, db_id, session, lock_type, fin FROM tx_log ORDER BY fin DESC, id DESC LIMIT 100
