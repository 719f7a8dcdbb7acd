-- The latest 120 graded polls per primary, numbered from the oldest of them.
WITH graded AS (
  SELECT primary_id, id, captured_at, coalesce(lag_seconds, 0.0) AS lag,
         CASE WHEN coalesce(lag_seconds, 0) <= 2 THEN 'ACCEPTABLE' WHEN coalesce(lag_seconds, 0) >= 20 THEN 'CRITICAL' ELSE 'WARNING' END AS grade,
         row_number() OVER (PARTITION BY primary_id ORDER BY captured_at DESC, id DESC) AS rn
  FROM lag_samples
)
SELECT primary_id, (row_number() OVER (PARTITION BY primary_id ORDER BY captured_at, id))::INTEGER AS pos, id, captured_at, lag, grade
FROM graded WHERE rn <= 120
