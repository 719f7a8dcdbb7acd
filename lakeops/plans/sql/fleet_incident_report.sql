-- Critical events at most an hour apart, grouped per database, and the alerts raised meanwhile.
WITH distinct_samples AS (SELECT DISTINCT ON (sample_id) * FROM health_counters),
good AS (
  SELECT sample_id, deadlocks_cum - lag(deadlocks_cum) OVER w AS grown, deadlocks_cum, lag(deadlocks_cum) OVER w AS before
  FROM distinct_samples WHERE collect_error IS NULL AND deadlocks_cum IS NOT NULL WINDOW w AS (PARTITION BY db_id ORDER BY capture_time, sample_id)
), events AS (
  SELECT s.db_id, s.capture_time AS moment, 'm' AS kind FROM distinct_samples s LEFT JOIN good g USING (sample_id)
  WHERE s.collect_error IS NOT NULL OR s.lock_count >= 250
    OR CASE WHEN g.before IS NULL THEN 0 WHEN g.grown < 0 THEN g.deadlocks_cum ELSE g.grown END >= 3
    -- Shares reach their tier once rounded to two decimals.
    OR (s.blks_hit + s.blks_read > 0 AND s.blks_read::HUGEINT * 100000 >= (s.blks_hit + s.blks_read)::HUGEINT * 84995)
    OR (s.max_conn > 0 AND (s.idle_tx * 100000 >= s.max_conn * 84995 OR s.conn_count * 100000 >= s.max_conn * 79995))
  UNION ALL SELECT db_id, fin, 'd' FROM tx_log WHERE lock_type = 'DEADLOCK'
  UNION ALL SELECT db_id, created_at, 's' FROM query_log WHERE duration_ms >= 2000
  UNION ALL SELECT primary_id, captured_at, 'r' FROM lag_samples WHERE lag_seconds >= 20
), opened AS (
  SELECT *, coalesce(moment > lag(moment) OVER (PARTITION BY db_id ORDER BY moment) + INTERVAL 60 MINUTE, true) AS opens FROM events
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY db_id ORDER BY moment, opens DESC ROWS UNBOUNDED PRECEDING) AS n FROM opened
), incidents AS (
  SELECT db_id, min(moment) AS inicio, max(moment) AS fin, count(*) FILTER (kind = 'm') AS muestras, count(*) FILTER (kind = 'd') AS deadlocks,
    count(*) FILTER (kind = 's') AS sentencias, count(*) FILTER (kind = 'r') AS retrasos
  FROM numbered GROUP BY db_id, n
)
SELECT i.*, (SELECT count(*) FROM alert_log a WHERE a.db_id = i.db_id AND a.triggered_at BETWEEN i.inicio AND i.fin + INTERVAL 60 MINUTE) AS alertas
FROM incidents i
