"""Streaming jobs equal their batch forms, with rows arriving out of order and late, and survive a
restart from the checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
from pyspark.sql import functions as F

from lakeops.operators import health, replication
from lakeops.session import workspace
from lakeops.streaming import jobs
from tests.conftest import rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 10, tzinfo=UTC)
COUNTER_SCHEMA = (
    "sample_id bigint, db_id bigint, capture_time timestamp, blks_hit bigint, blks_read bigint, deadlocks_cum bigint, "
    "disk_bytes bigint, max_conn bigint, conn_count bigint, idle_tx bigint, lock_count bigint, collect_error string, "
    "received_at timestamp"
)


def _folder(spark, name):
    return f"{workspace(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def _write_batches(df, batches, folder):
    for b in batches:
        df.filter(F.col("_batch") == b).drop("_batch").coalesce(1).write.mode("append").parquet(folder)


def counter_rows(spark):
    """Samples of two databases; batch 2 carries a late sample that lands between earlier ones and
    a redelivered copy; a counter reset and a failed poll are included."""
    spec = [
        # batch, sample_id, db, minute, deadlocks_cum, error
        (0, 1, 1, 0, 5, None), (0, 2, 1, 20, 9, None), (0, 10, 2, 0, 1, None),
        (1, 4, 1, 60, 2, None), (1, 5, 1, 80, None, "timeout"), (1, 11, 2, 30, 3, None),
        (2, 3, 1, 40, 1, None), (2, 2, 1, 20, 9, None), (2, 6, 1, 100, 6, None),
        (3, 7, 1, 1000, 8, None),
    ]
    data = []
    for b, sid, db, m, cum, err in spec:
        ok = err is None
        data.append((b, sid, db, T0 + dt.timedelta(minutes=m), 90 if ok else None, 10 if ok else None, cum,
                     1048576 if ok else None, 100 if ok else None, 30 if ok else None, 5 if ok else None, 10 if ok else None, err,
                     T0 + dt.timedelta(minutes=b * 50)))
    return spark.createDataFrame(data, "_batch int, " + COUNTER_SCHEMA)


def test_stream_health_equals_batch_and_resumes(spark):
    df = counter_rows(spark)
    folder = _folder(spark, "counters")
    root = _folder(spark, "health")
    _write_batches(df, [0, 1], folder)
    schema = df.drop("_batch").schema
    jobs.stream_health(spark, folder, schema, root)
    _write_batches(df, [2, 3], folder)
    jobs.stream_health(spark, folder, schema, root)
    jobs.stream_health(spark, folder, schema, root)
    streamed = jobs.stream_health_result(spark, root)
    batch = health.graded_samples(df.drop("_batch"))
    assert rows(streamed, "sample_id") == rows(batch, "sample_id")
    deltas = {r["sample_id"]: r["deadlocks"] for r in streamed.collect()}
    assert (deltas[2], deltas[3], deltas[4], deltas[5], deltas[6]) == (4, 1, 1, 0, 4)


def test_stream_graded_lag_carries_labels(spark):
    data = [(b, i, 1, float(i), lab, T0 + dt.timedelta(minutes=i), "s") for b, i, lab in [(0, 1, "a"), (0, 2, None), (1, 3, None), (1, 4, "b"), (2, 5, None)]]
    df = spark.createDataFrame(data, "_batch int, id bigint, primary_id bigint, lag_seconds double, scenario_label string, captured_at timestamp, standby_state string")
    folder = _folder(spark, "lag")
    root = _folder(spark, "lagout")
    _write_batches(df, [0, 1, 2], folder)
    jobs.stream_graded_lag(spark, folder, df.drop("_batch").schema, root)
    streamed = rows(jobs.stream_graded_lag_result(spark, root), "id")
    batch = rows(replication.graded_lag(df.drop("_batch")).select("id", "primary_id", "lag", "grade", "scenario"), "id")
    assert streamed == batch
    assert [r[4] for r in streamed] == ["a", "a", "a", "b", "b"]


def test_stream_deadlock_events_once_per_transaction(spark):
    tx = [(b, i, 1, "s", "UPDATE", T0, T0 + dt.timedelta(minutes=i), 1, lt) for b, i, lt in
          [(0, 1, "DEADLOCK"), (0, 2, "SHARED"), (1, 3, "DEADLOCK"), (1, 1, "DEADLOCK"), (2, 4, "DEADLOCK")]]
    df = spark.createDataFrame(tx, "_batch int, id bigint, db_id bigint, session string, operacion string, inicio timestamp, fin timestamp, wait_time int, lock_type string")
    recorded = spark.createDataFrame([(4,)], "tx_log_id bigint")
    folder = _folder(spark, "tx")
    root = _folder(spark, "dl")
    _write_batches(df, [0, 1, 2], folder)
    jobs.stream_deadlock_events(spark, folder, df.drop("_batch").schema, recorded, root)
    assert rows(jobs.stream_deadlock_result(spark, root).select("tx_log_id"), "tx_log_id") == [(1,), (3,)]


def test_stream_trailing_windows(spark):
    tx = [(b, i, 1, "s", "UPDATE", T0, T0 + dt.timedelta(minutes=m), w, lt) for b, i, m, w, lt in
          [(0, 1, 5, 10, "DEADLOCK"), (0, 2, 50, 21, "SHARED"), (1, 3, 65, 3, "TIMEOUT"), (1, 4, 20, 0, "SHARED")]]
    df = spark.createDataFrame(tx, "_batch int, id bigint, db_id bigint, session string, operacion string, inicio timestamp, fin timestamp, wait_time int, lock_type string")
    folder = _folder(spark, "tx2")
    root = _folder(spark, "win")
    _write_batches(df, [0, 1], folder)
    jobs.stream_trailing_stats(spark, folder, df.drop("_batch").schema, root)
    out = rows(jobs.stream_trailing_result(spark, root), "window_start")
    start = T0.replace(tzinfo=None)
    assert out == [(start, start + dt.timedelta(hours=1), 3, 1, 0, 10), (start + dt.timedelta(hours=1), start + dt.timedelta(hours=2), 1, 0, 1, 3)]


def test_deadlocks_and_windows_take_rows_of_any_age(spark):
    """A transaction that ended 40 days before those already seen, delivered twice."""
    old = T0 - dt.timedelta(days=40)
    tx = [(0, 1, T0), (0, 2, T0), (1, 3, old), (2, 3, old), (2, 1, T0)]
    df = spark.createDataFrame([(b, i, 1, "s", "UPDATE", end, end, 4, "DEADLOCK") for b, i, end in tx],
        "_batch int, id bigint, db_id bigint, session string, operacion string, inicio timestamp, fin timestamp, wait_time int, lock_type string")
    folder = _folder(spark, "old-tx")
    _write_batches(df, [0, 1, 2], folder)
    schema, recorded = df.drop("_batch").schema, spark.createDataFrame([(2,)], "tx_log_id bigint")
    roots = [_folder(spark, name) for name in ("old-events", "old-windows")]
    jobs.stream_deadlock_events(spark, folder, schema, recorded, roots[0])
    assert rows(jobs.stream_deadlock_result(spark, roots[0]).select("tx_log_id"), "tx_log_id") == [(1,), (3,)]
    jobs.stream_trailing_stats(spark, folder, schema, roots[1])
    assert [r[2:] for r in rows(jobs.stream_trailing_result(spark, roots[1]), "window_start")] == [(2, 2, 0, 4), (3, 3, 0, 4)]


def test_alert_rules_count_from_their_edit(spark):
    """Three samples at 60 % CPU: the rule's limit is 90 at first, 50 from minute 30, and it is off from minute 90."""
    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    root = _folder(spark, "alerts")
    edits = [(1, "RULE", at(-10), 1, "CPU_HIGH", "cpu_pct", True, 90.0, 5, "WARNING", "EMAIL", 300), (2, "RULE", at(30), 1, "CPU_HIGH", "cpu_pct", None, 50.0, None, None, None, None),
             (3, "RULE", at(90), 1, "CPU_HIGH", "cpu_pct", False, None, None, None, None, None)]
    spark.createDataFrame(edits, "id long, kind string, changed_at timestamp, rule_id long, code string, metric_source string, enabled boolean, threshold_num double, window_minutes int, severity string, action string, cooldown_sec int").write.parquet(f"{root}/changes")
    samples = [(k, k + 1, 1, at(60 * k), 40, 60, 0, 0, 100, 10, 5, 0, None, at(60 * k)) for k in range(3)]
    _write_batches(spark.createDataFrame(samples, "_batch int, " + COUNTER_SCHEMA), range(3), f"{root}/in")
    fleet = {
        "deadlock_events": spark.createDataFrame([], "detected_at timestamp"),
        "lag_samples": spark.createDataFrame([], "id long, captured_at timestamp, lag_seconds double"),
        "backup_history": spark.createDataFrame([], "id long, db_id long, kind string, created_at timestamp, restore_point timestamp, purged boolean, local_path string"),
    }
    raised = "rule_id long, db_id long, engine_name string, severity string, status string, action_taken string, triggered_at timestamp, condition_text string, message string, detail string"
    spark.createDataFrame([], raised).write.parquet(f"{root}/alerts/batch_id=__HIVE_DEFAULT_PARTITION__")
    databases = spark.createDataFrame([(1, "main")], "id long, nombre string")
    schema = spark.read.parquet(f"{root}/in").schema
    jobs.stream_alerts(spark, f"{root}/in", schema, databases, fleet, f"{root}/changes", f"{root}/alerts", root)
    found = jobs.stream_alerts_result(spark, f"{root}/alerts").select("rule_id", "db_id", F.unix_micros("triggered_at"), "condition_text")
    assert rows(found) == [(1, 1, int(at(60).timestamp()) * 1_000_000, "cpu_pct > 50.0")]
