-- Replication lag grades.
SELECT id, lag_seconds,
       CASE WHEN coalesce(lag_seconds, 0) <= 2 THEN 'ACCEPTABLE' WHEN coalesce(lag_seconds, 0) >= 20 THEN 'CRITICAL' ELSE 'WARNING' END AS grade
FROM lag_samples
