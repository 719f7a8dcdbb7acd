-- Deadlock rule: more than 3 deadlocks detected fleet-wide in the 60 minutes before 2026-06-01 UTC.
WITH n AS (
  SELECT count(*)::DOUBLE AS value FROM deadlock_events
  WHERE detected_at > TIMESTAMPTZ '2026-05-31 23:00:00+00' AND detected_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
)
SELECT 2::BIGINT AS rule_id, NULL::BIGINT AS db_id, NULL::VARCHAR AS engine_name, value,
       'deadlocks_window > 3.0' AS condition_text, printf('deadlocks in window: %.2f', value) AS message
FROM n WHERE value > 3
