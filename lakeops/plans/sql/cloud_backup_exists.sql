-- Whether each database has an unpurged off-site backup.
SELECT db_id, coalesce(bool_or(purged IS DISTINCT FROM true AND (cloud_object_key IS NOT NULL OR (remote_url IS NOT NULL AND remote_url <> ''))), false) AS has_cloud
FROM backup_history GROUP BY db_id
