-- Speed class of every logged statement.
SELECT id, db_id, duration_ms,
       CASE WHEN duration_ms < 100 THEN 'FAST' WHEN duration_ms < 500 THEN 'MEDIUM'
            WHEN duration_ms < 2000 THEN 'SLOW' ELSE 'CRITICAL' END AS speed_class
FROM query_log
