-- The latest fix applied to each statement not yet optimized.
WITH latest AS (
  SELECT query_log_id, max(id) AS fix_id, max({'id': id, 'v': duration_after_ms}).v AS after_ms, max({'id': id, 'v': index_applied}).v AS ix
  FROM query_fixes GROUP BY query_log_id
)
SELECT q.id,
       q.is_optimized OR (l.fix_id IS NOT NULL AND NOT q.is_optimized) AS is_optimized,
       CASE WHEN l.fix_id IS NOT NULL AND NOT q.is_optimized THEN l.after_ms ELSE q.duration_ms END AS duration_ms,
       CASE WHEN l.fix_id IS NOT NULL AND NOT q.is_optimized THEN l.ix END AS index_used,
       CASE WHEN l.fix_id IS NOT NULL AND NOT q.is_optimized
            THEN '/* optimized with index ' || coalesce(l.ix, '') || ' */ ' || q.query_text ELSE q.optimized_query_text END AS optimized_query_text,
       CASE WHEN l.fix_id IS NOT NULL AND NOT q.is_optimized THEN 'APPLIED' WHEN l.fix_id IS NOT NULL THEN 'REFUSED' ELSE 'NONE' END AS outcome
FROM query_log q LEFT JOIN latest l ON l.query_log_id = q.id
