-- Unpurged backups with an uploaded flag.
SELECT id, db_id, kind, size_mb, created_at,
       (remote_url IS NOT NULL AND remote_url <> '') AS subido_nube, coalesce(notes, '') AS notes
FROM backup_history WHERE purged IS DISTINCT FROM true
