-- Status after each database's latest probe.
WITH probe AS (
  SELECT db_id, collect_error FROM (
    SELECT db_id, collect_error, row_number() OVER (PARTITION BY db_id ORDER BY capture_time DESC, sample_id DESC) AS rn
    FROM health_counters) WHERE rn = 1
)
SELECT c.id, c.status AS status_before,
       CASE WHEN c.motor = 'POSTGRESQL' AND p.db_id IS NOT NULL
            THEN CASE WHEN p.collect_error IS NULL THEN 'ACTIVE' ELSE 'ERROR' END
            ELSE c.status END AS status_after
FROM db_connections c LEFT JOIN probe p ON p.db_id = c.id
