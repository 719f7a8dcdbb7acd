-- Per-sample deadlock increments over successful samples in capture order.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM health_counters),
ok AS (
  SELECT sample_id, db_id, capture_time, deadlocks_cum,
         lag(deadlocks_cum) OVER (PARTITION BY db_id ORDER BY capture_time, sample_id) AS prev
  FROM s WHERE collect_error IS NULL
)
SELECT sample_id, db_id, capture_time,
       (CASE WHEN prev IS NULL THEN 0 WHEN deadlocks_cum < prev THEN deadlocks_cum ELSE deadlocks_cum - prev END)::BIGINT AS deadlocks
FROM ok
UNION ALL
SELECT sample_id, db_id, capture_time, 0::BIGINT FROM s WHERE collect_error IS NOT NULL
