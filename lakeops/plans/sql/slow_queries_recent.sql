-- SLOW and CRITICAL statements with a 200-character preview.
SELECT id, db_id, substr(query_text, 1, 200) AS preview, duration_ms,
       CASE WHEN duration_ms < 2000 THEN 'SLOW' ELSE 'CRITICAL' END AS speed_class, created_at
FROM query_log
WHERE duration_ms >= 500
