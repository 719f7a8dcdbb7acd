"""Rule-based alerts over fleet telemetry: rule hits, cooldown, one evaluation cycle, sustained
breaches, the alert feed and webhook payloads.

Rule hits share one shape: (rule_id, db_id, engine_name, value, condition_text, message); db_id and
engine_name are null for fleet-wide rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.timefns import ts_lit
from lakeops.operators.ordering import day_bucket, last_non_null

HIT_COLUMNS = ["rule_id", "db_id", "engine_name", "value", "condition_text", "message"]

# Seeded alert rules: id, code, metric source, threshold, window minutes, severity, action,
# cooldown seconds, enabled.
DEFAULT_RULES = [
    (1, "CPU_HIGH", "cpu_pct", 85.0, 5, "WARNING", "EMAIL_DASHBOARD", 300, True),
    (2, "DEADLOCKS", "deadlocks_window", 3.0, 60, "CRITICAL", "DASHBOARD", 300, True),
    (3, "BACKUP_FAIL", "backup_sla_fail", 1.0, 1440, "CRITICAL", "EMAIL_DASHBOARD", 300, True),
    (4, "REPL_LAG", "replication_lag_sec", 10.0, 5, "WARNING", "DASHBOARD", 300, True),
    (5, "DISK_PRESSURE", "memory_pct", 90.0, 10, "CRITICAL", "EMAIL_DASHBOARD", 300, True),
    (6, "CONN_PRESSURE", "conn_pressure_pct", 80.0, 10, "WARNING", "DASHBOARD", 300, True),
]
RULES_SCHEMA = (
    "id bigint, code string, metric_source string, threshold_num double, window_minutes int, "
    "severity string, action string, cooldown_sec int, enabled boolean"
)


def rules_frame(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    """The alert rules as a (small) DataFrame."""
    return spark.createDataFrame(list(rules), RULES_SCHEMA)


def _hit(rule_id: Column, db_id: Column, engine: Column, value: Column, condition: Column, message: Column) -> list[Column]:
    return [
        rule_id.cast("bigint").alias("rule_id"),
        db_id.cast("bigint").alias("db_id"),
        engine.cast("string").alias("engine_name"),
        value.cast("double").alias("value"),
        condition.alias("condition_text"),
        message.alias("message"),
    ]


def _rule(rules: DataFrame, source: str) -> DataFrame:
    return F.broadcast(rules.filter(F.col("enabled") & (F.col("metric_source") == source)))


def alert_metric_threshold(latest: DataFrame, connections: DataFrame, rules: DataFrame) -> DataFrame:
    """CPU and memory rules on each database's newest sample: value strictly above the threshold.
    Unpivot the two metrics, then a broadcast join on the metric with the threshold as a theta
    condition."""
    names = connections.select(F.col("id").alias("db_id"), F.col("nombre").alias("engine_name"))
    values = latest.join(names, "db_id").select(
        "db_id", "engine_name", F.col("cpu_pct").cast("double").alias("cpu_pct"), F.col("memory_pct").cast("double").alias("memory_pct")
    ).unpivot(["db_id", "engine_name"], ["cpu_pct", "memory_pct"], "metric_source", "value")
    r = rules.filter(F.col("enabled") & F.col("metric_source").isin("cpu_pct", "memory_pct"))
    j = values.join(F.broadcast(r), (values.metric_source == r.metric_source) & (values.value > r.threshold_num))
    cond = F.format_string("%s > %s", values.metric_source, F.col("threshold_num"))
    msg = F.format_string("%s %s at %.2f on %s", F.col("code"), values.metric_source, F.col("value"), F.col("engine_name"))
    return j.select(*_hit(F.col("id"), F.col("db_id"), F.col("engine_name"), F.col("value"), cond, msg))


def alert_conn_pressure(latest: DataFrame, connections: DataFrame, rules: DataFrame, max_conn: int = 250) -> DataFrame:
    """Connection pressure 100 * connections / max(1, max_conn) above the rule threshold, where
    max_conn is the control database's limit."""
    names = connections.select(F.col("id").alias("db_id"), F.col("nombre").alias("engine_name"))
    value = F.lit(100.0) * F.col("connections").cast("double") / F.lit(float(max(1, max_conn)))
    staged = latest.join(names, "db_id").select("db_id", "engine_name", value.alias("value"))
    j = staged.crossJoin(_rule(rules, "conn_pressure_pct")).filter(F.col("value") > F.col("threshold_num"))
    cond = F.format_string("conn_pressure_pct > %s", F.col("threshold_num"))
    msg = F.format_string("CONN_PRESSURE %.2f%% of %d connections on %s", F.col("value"), F.lit(max_conn), F.col("engine_name"))
    return j.select(*_hit(F.col("id"), F.col("db_id"), F.col("engine_name"), F.col("value"), cond, msg))


def _fleet_hit(value_row: DataFrame, rules: DataFrame, source: str, passes: Column, label: str) -> DataFrame:
    j = value_row.crossJoin(_rule(rules, source)).filter(passes)
    cond = F.format_string(f"{source} > %s", F.col("threshold_num"))
    msg = F.format_string(f"{label}: %.2f", F.col("value"))
    return j.select(*_hit(F.col("id"), F.lit(None), F.lit(None), F.col("value"), cond, msg))


def _count_in_window(rows: DataFrame, time: str, rules: DataFrame, source: str, as_of: dt.datetime) -> DataFrame:
    """One row with ``value``, the rows whose ``time`` is in (as_of - window, as_of], where the window
    is that of the source's rule."""
    start = ts_lit(as_of) - F.make_dt_interval(mins=F.col("window_minutes"))
    windows = _rule(rules, source).select("window_minutes")
    recent = rows.select(time).filter(F.col(time) <= ts_lit(as_of)).crossJoin(windows).filter(F.col(time) > start)
    return recent.agg(F.count(F.lit(1)).cast("double").alias("value"))


def alert_deadlock_window(events: DataFrame, rules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Fleet-wide: more deadlocks than the threshold detected within the rule's window before ``as_of``."""
    n = _count_in_window(events, "detected_at", rules, "deadlocks_window", as_of)
    return _fleet_hit(n, rules, "deadlocks_window", F.col("value") > F.col("threshold_num"), "deadlocks in window")


def alert_replication_lag(lag_samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Newest lag sample of the whole table (latest captured_at, then id) above the threshold;
    no sample or a null lag gives no hit."""
    newest = lag_samples.orderBy(F.desc("captured_at"), F.desc("id")).limit(1).select(F.col("lag_seconds").alias("value"))
    return _fleet_hit(newest, rules, "replication_lag_sec", F.col("value") > F.col("threshold_num"), "replication lag seconds")


def alert_backup_sla(rpo_gaps: DataFrame, rules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Any unpurged FULL within the rule's window before ``as_of`` that missed its recovery-point target
    (the rule's threshold is not used); value = number of such backups."""
    missed = rpo_gaps.filter((F.col("kind") == "FULL") & ~F.col("sla_met"))
    failures = _count_in_window(missed, "created_at", rules, "backup_sla_fail", as_of)
    return _fleet_hit(failures, rules, "backup_sla_fail", F.col("value") >= 1, "FULL backups missing RPO")


def alert_cooldown(hits: DataFrame, alert_log: DataFrame, rules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Drop hits repeating an OPEN or ACKNOWLEDGED alert of the same rule and database (nulls
    equal) raised within the rule's cooldown."""
    cooldowns = F.broadcast(rules.select(F.col("id").alias("rule_id"), "cooldown_sec"))
    recent = (
        alert_log.filter(F.col("status").isin("OPEN", "ACKNOWLEDGED"))
        .join(cooldowns, "rule_id")
        .filter(F.col("triggered_at") > ts_lit(as_of) - F.make_dt_interval(secs=F.col("cooldown_sec")))
        .select(F.col("rule_id").alias("_r"), F.col("db_id").alias("_d"))
    )
    cond = (hits.rule_id.eqNullSafe(recent._r)) & (hits.db_id.eqNullSafe(recent._d))
    return hits.join(recent, cond, "left_anti")


def new_alerts(hits: DataFrame, rules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """OPEN alerts for the hits, with severity and action from their rule and the value as JSON."""
    r = F.broadcast(rules.select(F.col("id").alias("rule_id"), "severity", F.col("action").alias("action_taken")))
    return hits.join(r, "rule_id").select(
        "rule_id",
        "db_id",
        "engine_name",
        "severity",
        F.lit("OPEN").alias("status"),
        "action_taken",
        ts_lit(as_of).alias("triggered_at"),
        "condition_text",
        "message",
        F.to_json(F.struct("value")).alias("detail"),
    )


def sustained_breach(graded: DataFrame) -> DataFrame:
    """Alerts that fire once a condition has held without a break for its hold time: a run is a
    maximal stretch of consecutive samples (per database, by capture time) meeting the condition,
    and it fires at its first sample at least the hold time after the run's start.

    Both order-dependent steps - the previous sample's state and the start of the current run -
    are carry-forwards, computed per (database, condition) in day slices."""
    conditions = {
        "HighCpu": (F.col("cpu_pct") > 85, 120),
        "CriticalHealth": (F.col("grade") == "CRITICAL", 60),
        "HighConnections": (F.col("connections") > 80, 180),
    }
    flags = graded.select(
        "db_id", "capture_time", "sample_id", *[F.coalesce(c, F.lit(False)).alias(n) for n, (c, _) in conditions.items()]
    ).unpivot(["db_id", "capture_time", "sample_id"], list(conditions), "alertname", "on")
    keys, order, days = ["db_id", "alertname"], ["capture_time", "sample_id"], day_bucket("capture_time")
    with_prev = last_non_null(flags, keys, order, "on", "_prev_on", False, days)
    starts = with_prev.withColumn(
        "_start_here", F.when(F.col("on") & ~F.coalesce(F.col("_prev_on"), F.lit(False)), F.col("capture_time"))
    )
    runs = last_non_null(starts, keys, order, "_start_here", "run_start", True, days).filter("on")
    holds = F.create_map(*[x for n, (_, h) in conditions.items() for x in (F.lit(n), F.lit(h))])
    fired = runs.filter(
        F.unix_micros("capture_time") - F.unix_micros("run_start") >= holds[F.col("alertname")] * F.lit(1_000_000)
    )
    return fired.groupBy("db_id", "alertname", "run_start").agg(F.min("capture_time").alias("fired_at"))


RULE_CODES = {r[0]: r[1] for r in DEFAULT_RULES}


def alert_feed(alert_log: DataFrame, rules: DataFrame, open_only: bool = True, limit: int | None = 50) -> DataFrame:
    """Latest alerts with their rule code (null when the rule is unknown), newest first."""
    a = alert_log.filter(F.col("status") != "RESOLVED") if open_only else alert_log
    codes = F.broadcast(rules.select(F.col("id").alias("rule_id"), F.col("code").alias("rule_code")))
    out = a.join(codes, "rule_id", "left").select(
        "id", "rule_id", "rule_code", "db_id", "severity", "status", "triggered_at"
    ).orderBy(F.desc("triggered_at"), F.desc("id"))
    return out.limit(limit) if limit is not None else out


def resolve_alerts(alert_log: DataFrame, ids: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Mark the chosen alerts RESOLVED at as_of; already resolved ones keep their time."""
    chosen = ids.select(F.col("id")).distinct().withColumn("_chosen", F.lit(True))
    j = alert_log.join(chosen, "id", "left")
    pick = F.col("_chosen").isNotNull() & (F.col("status") != "RESOLVED")
    return j.select(
        "id",
        F.when(pick, F.lit("RESOLVED")).otherwise(F.col("status")).alias("status"),
        F.when(pick, ts_lit(as_of)).otherwise(F.col("resolved_at")).alias("resolved_at"),
    )


WEBHOOK_SCHEMA = "struct<alerts: array<struct<status: string, labels: map<string,string>, annotations: map<string,string>>>>"


def webhook_alerts(payloads: DataFrame) -> DataFrame:
    """One alert per payload item that is not resolved: missing status means firing; summary
    defaults to 'Alertmanager'; severity 'critical' in any case gives CRITICAL, else WARNING."""
    parsed = payloads.select("payload_id", F.from_json("payload", WEBHOOK_SCHEMA).alias("p"))
    items = parsed.select("payload_id", F.posexplode("p.alerts").alias("pos", "a"))
    status = F.lower(F.coalesce(F.col("a.status"), F.lit("firing")))
    severity = F.try_element_at(F.col("a.labels"), F.lit("severity"))
    return items.filter(status != "resolved").select(
        "payload_id",
        "pos",
        F.when(F.lower(severity) == "critical", "CRITICAL").otherwise("WARNING").alias("severity"),
        F.coalesce(F.try_element_at(F.col("a.annotations"), F.lit("summary")), F.lit("Alertmanager")).alias("condition_text"),
        F.try_element_at(F.col("a.annotations"), F.lit("description")).alias("message"),
        F.try_element_at(F.col("a.labels"), F.lit("alertname")).alias("alertname"),
        F.lit("OPEN").alias("status"),
    )


RULE_SETTINGS = ("enabled", "threshold_num", "window_minutes", "severity", "action", "cooldown_sec")


def alert_rule_versions(control_changes: DataFrame) -> DataFrame:
    """The settings of each alert rule after every edit, valid until the rule's next edit. A setting that
    an edit leaves null keeps its value."""
    edits = Window.partitionBy("rule_id").orderBy("changed_at", "id")
    so_far = edits.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return control_changes.filter("kind = 'RULE' and rule_id is not null").select(
        "id", "rule_id", "code", "metric_source",
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in RULE_SETTINGS],
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(edits).alias("valid_to"),
    )


def rule_versions_at(control_changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The version of each alert rule that holds at ``as_of``; rules created later are absent."""
    at = ts_lit(as_of)
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return alert_rule_versions(control_changes).filter(holds)


def rules_in_force(control_changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The alert rules at ``as_of`` in the shape of ``rules_frame``."""
    versions = rule_versions_at(control_changes, as_of)
    return versions.select("rule_id", "code", "metric_source", *RULE_SETTINGS).withColumnRenamed("rule_id", "id")
