-- Seconds since the latest earlier usable FULL, per unpurged backup.
WITH ordered AS (
  SELECT *, max(CASE WHEN kind = 'FULL' AND purged IS DISTINCT FROM true AND local_path IS NOT NULL THEN created_at END)
            OVER (PARTITION BY db_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS full_ts
  FROM backup_history
)
SELECT id, db_id, kind,
       CASE WHEN full_ts IS NOT NULL THEN greatest(0.0, (epoch_us(created_at) - epoch_us(full_ts)) / 1e6) END AS rpo_gap_sec,
       (full_ts IS NULL OR (epoch_us(created_at) - epoch_us(full_ts)) / 1e6 <= 900) AS sla_met
FROM ordered WHERE purged IS DISTINCT FROM true
