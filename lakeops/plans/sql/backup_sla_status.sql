-- Age of the last usable FULL against the RPO and last observed restore time against the RTO.
WITH per_db AS (
  SELECT db_id,
    max(CASE WHEN kind = 'FULL' AND purged IS DISTINCT FROM true AND local_path IS NOT NULL
              AND created_at >= TIMESTAMPTZ '2026-05-02 00:00:00+00' AND created_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
             THEN created_at END) AS last_full,
    (max({'id': id, 'rto': rto_observed_sec}) FILTER (WHERE kind = 'FULL' AND purged IS DISTINCT FROM true)).rto AS rto
  FROM backup_history GROUP BY db_id
)
SELECT db_id,
       (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(last_full)) / 1e6 AS rpo_age_sec,
       coalesce((epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(last_full)) / 1e6 <= 900, false) AS rpo_met,
       rto AS rto_observed_sec, rto <= 2700 AS rto_met, 900 AS target_rpo_sec, 2700 AS target_rto_sec
FROM per_db
