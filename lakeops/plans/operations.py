"""Backup, alert and replication jobs over the fleet tables, and the fleet's BI refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators import alerts, backups, demo, health, incidents, replication, settings, snapshots, trips
from lakeops.operators.tables import table_row_counts as count_rows
from lakeops.plans.fleet import AS_OF
from lakeops.session import fresh_dir
from lakeops.sources.files import write_layer
from lakeops.sources.tables import FLEET_TABLES, SALES_FEEDS, read_table


def _history(spark, d):
    return read_table(spark, d, "backup_history")


# ---------------------------------------------------------------- backups


def backup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return backups.backup_catalog(_history(spark, data_dir))


def backup_rpo_gap(spark: SparkSession, data_dir: str, target_sec: float = 900) -> DataFrame:
    return backups.backup_rpo_gap(_history(spark, data_dir), target_sec).drop("created_at")


def backup_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return backups.backup_lineage(_history(spark, data_dir)).select("id", "db_id", "kind", "depends_on_id", "parent_full_id")


def restore_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return backups.restore_chain(_history(spark, data_dir)).select("db_id", "anchor_id", "step", "id", "kind")


def restore_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return backups.restore_tables(backups.restore_chain(_history(spark, data_dir)))


def backup_sla_status(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return backups.backup_sla_status(_history(spark, data_dir), as_of)


def cloud_backup_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return backups.cloud_backup_exists(_history(spark, data_dir))


def retention_purge(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return backups.retention_purge(_history(spark, data_dir), as_of)


BACKED_UP_TABLES = ("db_connections", "query_log", "tx_log", "backup_history", "alert_log")


def backup_full_snapshot_to(spark: SparkSession, data_dir: str, folder: str, label: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Full backup of the fleet's control tables into ``folder``: a copy of each table, one
    manifest row per table (14-day retention), one row appended to the backup history kept
    beside the copies, and the list of the files written."""
    tables = {n: read_table(spark, data_dir, n) for n in BACKED_UP_TABLES}
    manifest = snapshots.backup_tables(spark, tables, f"{folder}/copies", "FULL", as_of, label)
    write_layer(manifest, f"{folder}/manifest")
    manifest = spark.read.parquet(f"{folder}/manifest")
    base = _history(spark, data_dir).agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    row = snapshots.history_row(spark, manifest, int(base) + 1, 0, "FULL", f"{folder}/copies", as_of)
    row.write.mode("append").parquet(f"{folder}/backup_history")
    write_layer(snapshots.copied_files(spark, f"{folder}/copies"), f"{folder}/files")
    return manifest


def backup_full_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return backup_full_snapshot_to(spark, data_dir, fresh_dir(spark, "backups/full")).drop("path")


def artifact_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of the files of a new full backup."""
    folder = fresh_dir(spark, "backups/full")
    backup_full_snapshot_to(spark, data_dir, folder)
    return backup_checksums(spark, folder)


def backup_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of the files that the full backup in ``folder`` wrote, by the list made at backup
    time: a file that has gone since is reported as missing."""
    return snapshots.artifact_checksums(spark.read.parquet(f"{folder}/files"), snapshots.file_checksums(spark, f"{folder}/copies"))


def database_rows(spark: SparkSession, data_dir: str, copies: DataFrame) -> DataFrame:
    """Rows for the tables that backups name. The lake holds no rows of the databases' own tables, so
    each database's connection, statements, transactions and alerts are dealt to its tables."""
    times = {"db_connections": "created_at", "query_log": "created_at", "tx_log": "inicio", "alert_log": "triggered_at"}
    rows = None
    for name, time in times.items():
        table = read_table(spark, data_dir, name)
        since = F.coalesce(F.col(time).cast("timestamp"), F.timestamp_seconds(F.lit(0)))
        part = table.select(F.col("id" if name == "db_connections" else "db_id").alias("db_id"), since.alias("since"), F.to_json(F.struct(F.lit(name).alias("origin"), *table.columns)).alias("content"))
        rows = part if rows is None else rows.unionByName(part)
    names = copies.groupBy("db_id").agg(F.array_sort(F.collect_set("table_name")).alias("names"))
    dealt = F.get("names", F.pmod(F.xxhash64("content"), F.size("names")).cast("int"))
    return rows.join(names, "db_id").select("db_id", dealt.alias("table_name"), "since", "content")


def restore_from_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore drill for all databases: every member of a database's restore chain gets copies of the
    tables it includes, as they were at its time, and each table is restored from the last of them.
    Returns per table the winning copy, its rows and whether it equals the table at its last backup."""
    chain = backups.restore_chain(_history(spark, data_dir))
    copies = backups.chain_copies(chain)
    rows = database_rows(spark, data_dir, copies)
    folder = fresh_dir(spark, "backups/drill")
    write_layer(snapshots.rows_as_of(rows, copies), folder)
    return snapshots.restore_check(rows, copies, spark.read.parquet(folder), backups.restore_tables(chain))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_rows({n: read_table(spark, data_dir, n) for n in (*SALES_FEEDS, *FLEET_TABLES)})


# ---------------------------------------------------------------- alerts


def _latest(spark, d):
    return health.latest_graded(health.graded_samples(read_table(spark, d, "health_counters")))


def _rule_hits(spark: SparkSession, data_dir: str, rules: DataFrame, as_of: dt.datetime) -> DataFrame:
    conns = read_table(spark, data_dir, "db_connections")
    latest = _latest(spark, data_dir)
    gaps = backups.backup_rpo_gap(_history(spark, data_dir))
    parts = [
        alerts.alert_metric_threshold(latest, conns, rules),
        alerts.alert_conn_pressure(latest, conns, rules),
        alerts.alert_deadlock_window(read_table(spark, data_dir, "deadlock_events"), rules, as_of),
        alerts.alert_replication_lag(read_table(spark, data_dir, "lag_samples"), rules),
        alerts.alert_backup_sla(gaps, rules, as_of),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_metric_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_metric_threshold(_latest(spark, data_dir), read_table(spark, data_dir, "db_connections"), alerts.rules_frame(spark))


def alert_conn_pressure(spark: SparkSession, data_dir: str, max_conn: int = 250) -> DataFrame:
    return alerts.alert_conn_pressure(_latest(spark, data_dir), read_table(spark, data_dir, "db_connections"), alerts.rules_frame(spark), max_conn)


def alert_deadlock_window(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return alerts.alert_deadlock_window(read_table(spark, data_dir, "deadlock_events"), alerts.rules_frame(spark), as_of)


def alert_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_replication_lag(read_table(spark, data_dir, "lag_samples"), alerts.rules_frame(spark))


def alert_backup_sla(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return alerts.alert_backup_sla(backups.backup_rpo_gap(_history(spark, data_dir)), alerts.rules_frame(spark), as_of)


def alert_cooldown(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    rules = alerts.rules_frame(spark)
    return alerts.alert_cooldown(_rule_hits(spark, data_dir, rules, as_of), read_table(spark, data_dir, "alert_log"), rules, as_of)


def alert_engine_run(spark: SparkSession, data_dir: str, alert_table: str, as_of: dt.datetime = AS_OF, rules: DataFrame | None = None) -> DataFrame:
    """One engine cycle against the alert log at ``alert_table``: evaluate the enabled ``rules`` (by
    default the standard ones), apply cooldown against that log, append the new OPEN alerts and
    return them."""
    log = spark.read.parquet(alert_table)
    rules = rules or alerts.rules_frame(spark)
    fresh = alerts.new_alerts(alerts.alert_cooldown(_rule_hits(spark, data_dir, rules, as_of), log, rules, as_of), rules, as_of)
    staged = f"{alert_table}_new"
    write_layer(fresh, staged)
    fresh = spark.read.parquet(staged)
    base = log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    from lakeops.operators.ordering import dense_row_index

    numbered = dense_row_index(fresh.withColumn("_k", F.coalesce("db_id", F.lit(-1)) * 10 + F.col("rule_id")), ["_k"], out="_n")
    rows = numbered.crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("_n")).alias("id"), "rule_id", "db_id", "severity", "condition_text", "message", "status",
        "action_taken", "engine_name", "triggered_at", F.lit(None).cast("timestamp").alias("resolved_at"), "detail",
    )
    rows.select(*log.columns).write.mode("append").parquet(alert_table)
    return fresh


def alert_engine_cycle(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    table = fresh_dir(spark, "fleet/alert_log")
    write_layer(read_table(spark, data_dir, "alert_log"), table)
    return alert_engine_run(spark, data_dir, table, as_of)


def sustained_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.sustained_breach(health.graded_samples(read_table(spark, data_dir, "health_counters")))


def alert_feed(spark: SparkSession, data_dir: str, open_only: bool = True, limit: int = 50) -> DataFrame:
    return alerts.alert_feed(read_table(spark, data_dir, "alert_log"), alerts.rules_frame(spark), open_only, limit)


# ---------------------------------------------------------------- replication


def _lag(spark, d):
    return read_table(spark, d, "lag_samples")


def lag_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return replication.lag_grade(_lag(spark, data_dir))


def replication_monitor_into(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Append graded polls not yet in ``table`` (one row per poll) and return the table."""
    graded = replication.graded_lag(_lag(spark, data_dir))
    try:
        existing = spark.read.parquet(table)
        graded = graded.join(existing.select("id"), "id", "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    graded.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def replication_monitor_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return replication_monitor_into(spark, data_dir, fresh_dir(spark, "fleet/replication_lag"))


def worst_replica_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return replication.worst_replica_lag(read_table(spark, data_dir, "monitor_log"))


def alert_rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_rule_versions(read_table(spark, data_dir, "control_changes"))


def settings_in_force(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return settings.settings_in_force(read_table(spark, data_dir, "control_changes"), as_of)


def fleet_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    events = incidents.critical_events(*[read_table(spark, data_dir, n) for n in ("health_counters", "tx_log", "query_log", "lag_samples")])
    return incidents.fleet_incident_report(events, read_table(spark, data_dir, "alert_log"))


def webhook_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = read_table(spark, data_dir, "webhook_payloads")
    return alerts.webhook_alerts(payloads.select(F.col("id").alias("payload_id"), "payload"))


def failover_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard requests routed by the logged state of the shard's nodes, with the requests each shard served."""
    log = read_table(spark, data_dir, "shard_log").withColumnRenamed("logged_at", "ts")
    nodes = log.filter("kind in ('UP', 'DOWN')").select("shard", F.lower("node_role").alias("role"), "ts", (F.col("kind") == "UP").alias("up"))
    return trips.routing_report(trips.failover_routing(log.filter("kind = 'REQUEST'").select("id", "shard", "ts"), nodes))


def lag_history(spark: SparkSession, data_dir: str, n: int = 120) -> DataFrame:
    return replication.lag_history(_lag(spark, data_dir), n)


def latest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return replication.latest_lag(_lag(spark, data_dir))


# ---------------------------------------------------------------- BI refresh


def fleet_dashboard_marts_to(spark: SparkSession, data_dir: str, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write the six BI tables of the fleet (overwrite) and report their row counts."""
    from lakeops.plans import fleet as fleet_plans
    from lakeops.plans import workload as workload_plans

    views = {
        "performance_series": fleet_plans.performance_series(spark, data_dir),
        "activity_heatmap": workload_plans.activity_heatmap(spark, data_dir, as_of),
        "slow_queries_with_fix": workload_plans.slow_queries_with_fix(spark, data_dir),
        "backup_catalog": backup_catalog(spark, data_dir),
        "backup_sla_status": backup_sla_status(spark, data_dir, as_of),
        "availability_by_db": fleet_plans.availability_by_db(spark, data_dir, as_of),
    }
    out = None
    for name, df in views.items():
        write_layer(df, f"{root}/{name}")
        row = spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("vista"), "filas")
        out = row if out is None else out.unionByName(row)
    return out


def fleet_dashboard_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_dashboard_marts_to(spark, data_dir, fresh_dir(spark, "fleet/bi"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    from lakeops.operators.audit import constraint_violations as audit

    return audit({n: read_table(spark, data_dir, n) for n in (
        "db_connections", "query_log", "query_fixes", "tx_log", "deadlock_events", "backup_history", "alert_log")})



def partial_backup_to(spark: SparkSession, changes: DataFrame, history: DataFrame, kind: str, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """DIFF or INC backup: copy the whole of every dirty table (the changed rows that make up the
    table, per database) below ``folder`` and append one history row per database, also when
    nothing is dirty. Returns the per-database plan."""
    dirty = backups.dirty_tables(changes, history)
    databases = dirty.select("db_id").unionByName(history.select("db_id"))
    plan = backups.partial_backup_plan(dirty, databases, kind)
    flag = "touched_since_full" if kind == "DIFF" else "touched_since_any"
    picked = dirty.filter(F.col(flag)).select("db_id", "table_name")
    write_layer(changes.join(picked, ["db_id", "table_name"], "left_semi"), f"{folder}/copies", partition_by=["db_id", "table_name"])
    write_layer(plan, f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    base = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    from lakeops.operators.ordering import dense_row_index

    rows = dense_row_index(plan, ["db_id"], out="_n").crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("_n")).alias("id"),
        "db_id",
        "kind",
        F.lit(0).cast("decimal(14,4)").alias("size_mb"),
        F.lit(0).cast("decimal(14,4)").alias("duration_sec"),
        F.lit(as_of).cast("timestamp").alias("restore_point"),
        F.lit(f"{folder}/copies").alias("local_path"),
        F.col("tablas").alias("included_tables"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
        F.lit(False).alias("purged"),
    )
    rows.write.mode("append").parquet(f"{folder}/backup_history")
    return plan


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, key: list[str], ts: str, created: str) -> DataFrame:
    """Merge a batch into the versioned table at ``path``: the batch's latest row per key is
    inserted or replaces the stored attributes (first-load time kept); the result becomes the
    table's next version and is returned with the operation per key."""
    from lakeops.operators.tables import latest_row_per_key, upsert_by_key
    from lakeops.sources import versioned

    target = versioned.snapshot_as_of(spark, path)
    source = latest_row_per_key(batch, key, ts)
    merged = upsert_by_key(target.drop("op") if "op" in target.columns else target, source, key, ts, created)
    versioned.write_version(merged, path, operation="MERGE")
    return versioned.snapshot_as_of(spark, path)


def round_robin_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders (by key) dealt to customers (by key) in turn."""
    from lakeops.operators.trips import round_robin_assign as deal

    return deal(read_table(spark, data_dir, "orders"), "o_orderkey", read_table(spark, data_dir, "customer"), "c_custkey")


# ---------------------------------------------------------------- generators sized by the tables


def generate_sales_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic sales in three feeds, one shop sale per order of the orders table."""
    from lakeops.operators.generators import generate_sales

    return generate_sales(read_table(spark, data_dir, "orders"))


def generate_lab_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from lakeops.operators.generators import generate_lab_sales as gen

    return gen(read_table(spark, data_dir, "orders"))


def generate_skewed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    from lakeops.operators.generators import generate_skewed_orders as gen

    return gen(read_table(spark, data_dir, "orders"))


def _written_counts(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    for name, table in tables.items():
        write_layer(table, f"{folder}/{name}")
    return count_rows({name: spark.read.parquet(f"{folder}/{name}") for name in tables})


def generate_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five loan-book tables, one user per customer, and count the rows of each."""
    from lakeops.operators.generators import generate_loan_book as gen

    return _written_counts(spark, gen(read_table(spark, data_dir, "customer")), fresh_dir(spark, "generated/loan-book"))


def generate_telemetry(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write demo telemetry for every registered database and count the rows of each table."""
    from lakeops.operators.generators import generate_telemetry as gen

    return _written_counts(spark, gen(read_table(spark, data_dir, "db_connections"), as_of), fresh_dir(spark, "generated/telemetry"))


def demo_telemetry_fill_to(spark: SparkSession, data_dir: str, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Append demo rows below ``folder`` for databases without telemetry and report what each database's
    dashboards show. Databases that a table has demo rows for get none again, so a rerun changes nothing and
    completes a run that stopped."""
    telemetry = {n: read_table(spark, data_dir, n) for n in ("health_counters", "tx_log", "query_log")}
    databases = read_table(spark, data_dir, "db_connections")
    demo.fill_tables(demo.without_telemetry(databases, telemetry.values()), folder, as_of)
    return demo.dashboard_contents(databases, *telemetry.values(), *[spark.read.parquet(f"{folder}/{n}") for n in demo.TABLES])


def demo_telemetry_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return demo_telemetry_fill_to(spark, data_dir, fresh_dir(spark, "fleet/demo"))
