-- Fixed thresholds and targets, and the alert rules as last edited.
WITH fixed(lista, ajuste, valor) AS (VALUES
  ('health', 'cpu_warning_pct', 70), ('health', 'cpu_critical_pct', 85), ('health', 'memory_warning_pct', 70),
  ('health', 'memory_critical_pct', 85), ('health', 'conn_warning_pct', 60), ('health', 'conn_critical_pct', 80),
  ('health', 'locks_warning', 80), ('health', 'locks_critical', 250), ('health', 'deadlocks_warning', 1), ('health', 'deadlocks_critical', 3),
  ('lag', 'acceptable_max_sec', 2), ('lag', 'warning_ceiling_sec', 5), ('lag', 'critical_min_sec', 20),
  ('backup', 'target_rpo_sec', 900), ('backup', 'target_rto_sec', 2700)
), edits AS (
  SELECT * FROM control_changes WHERE kind = 'RULE' AND rule_id IS NOT NULL AND changed_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
), rules AS (
  SELECT rule_id, arg_max(id, (changed_at, id)) AS last_id,
    arg_max(enabled, (changed_at, id)) FILTER (enabled IS NOT NULL) AS enabled,
    arg_max(threshold_num, (changed_at, id)) FILTER (threshold_num IS NOT NULL) AS threshold_num,
    arg_max(window_minutes, (changed_at, id)) FILTER (window_minutes IS NOT NULL) AS window_minutes,
    arg_max(cooldown_sec, (changed_at, id)) FILTER (cooldown_sec IS NOT NULL) AS cooldown_sec,
    arg_max(severity, (changed_at, id)) FILTER (severity IS NOT NULL) AS severity,
    arg_max(action, (changed_at, id)) FILTER (action IS NOT NULL) AS action
  FROM edits GROUP BY rule_id
), named AS (SELECT r.*, e.code, e.metric_source FROM rules r JOIN edits e ON e.id = r.last_id)
SELECT lista, NULL::BIGINT AS rule_id, ajuste, valor::DOUBLE AS valor, NULL::VARCHAR AS texto FROM fixed
UNION ALL SELECT 'rule', rule_id, 'threshold_num', threshold_num, NULL FROM named
UNION ALL SELECT 'rule', rule_id, 'window_minutes', window_minutes, NULL FROM named
UNION ALL SELECT 'rule', rule_id, 'cooldown_sec', cooldown_sec, NULL FROM named
UNION ALL SELECT 'rule', rule_id, 'code', NULL, code FROM named
UNION ALL SELECT 'rule', rule_id, 'metric_source', NULL, metric_source FROM named
UNION ALL SELECT 'rule', rule_id, 'severity', NULL, severity FROM named
UNION ALL SELECT 'rule', rule_id, 'action', NULL, action FROM named
UNION ALL SELECT 'rule', rule_id, 'enabled', NULL, enabled::VARCHAR FROM named
