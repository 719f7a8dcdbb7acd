-- Operations and deadlocks of 'sim-w' sessions in the 24 hours before 2026-06-01 UTC.
SELECT db_id, count(*)::BIGINT AS operaciones, count(*) FILTER (WHERE lock_type = 'DEADLOCK')::BIGINT AS deadlocks
FROM tx_log
WHERE fin > TIMESTAMPTZ '2026-05-31 00:00:00+00' AND fin <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND starts_with(session, 'sim-w')
GROUP BY db_id
