-- Sessions, sessions idle in transaction and locks per database and activity poll.
SELECT db_id, noted_at AS poll_time, count(*) FILTER (kind = 'SESSION') AS sessions,
       count(*) FILTER (kind = 'SESSION' AND starts_with(lower(state), 'idle in transaction')) AS idle_in_transaction,
       count(*) FILTER (kind = 'LOCK') AS locks
FROM monitor_log WHERE kind IN ('SESSION', 'LOCK') GROUP BY ALL
