-- Operations, deadlocks, timeouts and mean wait of transactions ending in the 24 hours before 2026-06-01 UTC.
SELECT count(*)::BIGINT AS operaciones,
       count(*) FILTER (WHERE lock_type = 'DEADLOCK')::BIGINT AS deadlocks,
       count(*) FILTER (WHERE lock_type = 'TIMEOUT')::BIGINT AS timeouts,
       round(avg(wait_time))::BIGINT AS wait_promedio_ms
FROM tx_log
WHERE fin > TIMESTAMPTZ '2026-05-31 00:00:00+00' AND fin <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
