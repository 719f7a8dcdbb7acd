-- Mean duration of a tuned statement in the week before and after every tuning attempt.
WITH f AS (
  SELECT x.id AS fix_id, x.query_log_id,
         count(*) FILTER (r.created_at < x.created_at) AS runs_before, count(*) FILTER (r.created_at >= x.created_at) AS runs_after,
         sum(r.duration_ms) FILTER (r.created_at < x.created_at) AS before, sum(r.duration_ms) FILTER (r.created_at >= x.created_at) AS after
  FROM query_fixes x LEFT JOIN query_log q ON q.id = x.query_log_id
  LEFT JOIN query_log r ON r.db_id = q.db_id AND r.source_queryid = q.source_queryid
        AND r.created_at >= x.created_at - INTERVAL 7 DAY AND r.created_at < x.created_at + INTERVAL 7 DAY
  GROUP BY ALL),
m AS (SELECT fix_id, query_log_id, runs_before, runs_after,
             before::DOUBLE / nullif(runs_before, 0) AS mean_before_ms, after::DOUBLE / nullif(runs_after, 0) AS mean_after_ms FROM f)
SELECT *, 100 * (mean_before_ms - mean_after_ms) / nullif(mean_before_ms, 0) AS gain_pct FROM m
