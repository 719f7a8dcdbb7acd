-- The standby with the most lag of every replication poll, with the scenario running then.
SELECT p.id, p.db_id AS primary_id, p.noted_at AS polled_at, coalesce(s.replay_lag_sec, 0) AS lag_seconds,
       CASE WHEN s.id IS NULL THEN 'no_standby' ELSE s.state END AS standby_state,
       CASE WHEN s.id IS NOT NULL THEN coalesce(split_part(s.client_addr, '/', 1), 'unknown') END AS sender_host,
       (SELECT c.scenario FROM monitor_log c WHERE c.kind = 'SCENARIO' AND c.db_id = p.db_id AND c.noted_at <= p.noted_at
        ORDER BY c.noted_at DESC, c.id DESC LIMIT 1) AS scenario_label
FROM monitor_log p
LEFT JOIN (SELECT * FROM monitor_log WHERE kind = 'STANDBY'
           QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY replay_lag_sec DESC NULLS LAST, id) = 1) s ON s.poll_id = p.id
WHERE p.kind = 'POLL'
