-- Local backups whose retention expired by 2026-06-01 UTC.
WITH flagged AS (
  SELECT id, purged, coalesce(purged = false AND local_path IS NOT NULL
           AND coalesce(retention_until, created_at + INTERVAL 365 DAY) < TIMESTAMPTZ '2026-06-01 00:00:00+00', false) AS newly
  FROM backup_history
)
SELECT id, (purged OR newly) AS purged_after, newly AS newly_purged FROM flagged
