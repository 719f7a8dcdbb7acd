-- Newest lag sample per primary beside the thresholds.
SELECT primary_id, id, lag_seconds, captured_at, 2.0::DOUBLE AS acceptable_max_sec, 5.0::DOUBLE AS warning_ceiling_sec, 20.0::DOUBLE AS critical_min_sec
FROM (SELECT *, row_number() OVER (PARTITION BY primary_id ORDER BY captured_at DESC, id DESC) AS rn FROM lag_samples)
WHERE rn = 1
