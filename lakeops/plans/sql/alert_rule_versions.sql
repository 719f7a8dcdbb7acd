-- Settings of each alert rule after every edit, and while they held.
SELECT id, rule_id, code, metric_source,
       last_value(enabled IGNORE NULLS) OVER w AS enabled, last_value(threshold_num IGNORE NULLS) OVER w AS threshold_num,
       last_value(window_minutes IGNORE NULLS) OVER w AS window_minutes, last_value(severity IGNORE NULLS) OVER w AS severity,
       last_value(action IGNORE NULLS) OVER w AS action, last_value(cooldown_sec IGNORE NULLS) OVER w AS cooldown_sec,
       changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY rule_id ORDER BY changed_at, id) AS valid_to
FROM control_changes WHERE kind = 'RULE' AND rule_id IS NOT NULL
WINDOW w AS (PARTITION BY rule_id ORDER BY changed_at, id ROWS UNBOUNDED PRECEDING)
