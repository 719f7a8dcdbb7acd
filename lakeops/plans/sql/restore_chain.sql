-- Latest restorable FULL per database and its descendants, in restore order.
WITH kept AS (SELECT * FROM backup_history WHERE purged IS DISTINCT FROM true),
marked AS (
  SELECT *,
    last_value(CASE WHEN kind = 'FULL' AND local_path IS NOT NULL THEN id END IGNORE NULLS)
      OVER (PARTITION BY db_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_full
  FROM kept
),
anchors AS (
  SELECT db_id, max(id) AS anchor_id FROM kept
  WHERE kind = 'FULL' AND (local_path IS NOT NULL OR (remote_url IS NOT NULL AND remote_url <> ''))
  GROUP BY db_id
),
members AS (
  SELECT m.*, a.anchor_id FROM marked m JOIN anchors a ON a.db_id = m.db_id
  WHERE m.id = a.anchor_id OR (m.kind <> 'FULL' AND m.last_full = a.anchor_id)
)
SELECT db_id, anchor_id, (row_number() OVER (PARTITION BY db_id ORDER BY created_at, id))::INTEGER AS step, id, kind
FROM members
WHERE id = anchor_id
   OR ((local_path IS NOT NULL OR (remote_url IS NOT NULL AND remote_url <> '')) AND NOT coalesce(contains(lower(notes), 'skip'), false))
