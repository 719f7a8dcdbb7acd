-- Parent and base FULL of every kept backup (purged rows excluded).
WITH kept AS (SELECT * FROM backup_history WHERE purged IS DISTINCT FROM true),
marked AS (
  SELECT *,
    last_value(CASE WHEN kind = 'FULL' AND local_path IS NOT NULL THEN id END IGNORE NULLS)
      OVER (PARTITION BY db_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_full,
    last_value(CASE WHEN local_path IS NOT NULL THEN id END IGNORE NULLS)
      OVER (PARTITION BY db_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_local
  FROM kept
)
SELECT id, db_id, kind,
       CASE kind WHEN 'DIFF' THEN last_full WHEN 'INC' THEN prev_local END AS depends_on_id,
       CASE WHEN kind <> 'FULL' THEN last_full END AS parent_full_id
FROM marked
WHERE kind = 'FULL' OR last_full IS NOT NULL
