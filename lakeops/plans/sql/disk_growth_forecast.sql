-- Least-squares trend of disk use over 30 days, 90 days ahead.
WITH samples AS (
  SELECT DISTINCT sample_id, db_id, capture_time, round(disk_bytes::DECIMAL(20, 0) / 1048576, 2)::DECIMAL(14, 2) AS mb,
    (epoch_us(capture_time) - epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00')) / 86400e6 AS day
  FROM health_counters
  WHERE collect_error IS NULL AND disk_bytes IS NOT NULL
    AND capture_time BETWEEN TIMESTAMPTZ '2026-05-02 00:00:00+00' AND TIMESTAMPTZ '2026-06-01 00:00:00+00'
), trend AS (
  SELECT db_id, count(*) AS n, arg_max(mb, (capture_time, sample_id)) AS latest,
    CASE WHEN min(day) < max(day) THEN regr_slope(mb::DOUBLE, day) END AS slope, avg(mb::DOUBLE) AS mean_mb, avg(day) AS mean_day
  FROM samples GROUP BY db_id
)
SELECT c.id AS db_id, coalesce(n, 0) AS muestras, latest AS actual_mb, slope AS mb_por_dia,
  CASE WHEN slope IS NOT NULL THEN greatest(mean_mb + slope * (90 - mean_day), 0) END AS previsto_mb
FROM db_connections c LEFT JOIN trend t ON t.db_id = c.id
