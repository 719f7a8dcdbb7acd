-- What dashboards show when databases without telemetry have demo rows.
WITH s AS (SELECT db_id, count(DISTINCT sample_id) AS n, max(capture_time) AS latest FROM health_counters GROUP BY db_id),
  t AS (SELECT db_id, count(*) AS n FROM tx_log GROUP BY db_id),
  q AS (SELECT db_id, count(*) FILTER (duration_ms >= 500) AS n, max(duration_ms) AS longest FROM query_log GROUP BY db_id),
  d AS (SELECT c.id, s.db_id IS NULL AND t.db_id IS NULL AND q.db_id IS NULL AS demo, s.n AS samples, s.latest, t.n AS transactions, q.n AS slow, q.longest
    FROM db_connections c LEFT JOIN s ON s.db_id = c.id LEFT JOIN t ON t.db_id = c.id LEFT JOIN q ON q.db_id = c.id)
SELECT id AS db_id, demo,
  CASE WHEN demo THEN 84 ELSE coalesce(samples, 0) END AS muestras,
  CASE WHEN demo THEN TIMESTAMPTZ '2026-06-01 00:00:00+00' ELSE latest END AS ultima_muestra,
  CASE WHEN demo THEN 500 ELSE coalesce(transactions, 0) END AS operaciones,
  CASE WHEN demo THEN 12 ELSE coalesce(slow, 0) END AS lentas,
  CASE WHEN demo THEN 2760 ELSE longest END::DECIMAL(14, 3) AS max_ms
FROM d
