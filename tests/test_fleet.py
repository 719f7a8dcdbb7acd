"""Fleet operations: health grading, statements, transactions, backups, alerts, replication."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from lakeops.operators import alerts, backups, concurrency, health, replication, workload
from tests.conftest import rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 10, tzinfo=UTC)
AS_OF = dt.datetime(2026, 6, 1, tzinfo=UTC)

COUNTER_SCHEMA = (
    "sample_id bigint, db_id bigint, capture_time timestamp, blks_hit bigint, blks_read bigint, deadlocks_cum bigint, "
    "disk_bytes bigint, max_conn bigint, conn_count bigint, idle_tx bigint, lock_count bigint, collect_error string, "
    "received_at timestamp"
)


def counters(spark, samples):
    """samples: (sample_id, db_id, minute, hit, read, deadlocks_cum, max_conn, conn, idle, locks, error)."""
    data = [
        (sid, db, T0 + dt.timedelta(minutes=m), hit, read, dl, 1048576 * 3, mx, conn, idle, locks, err, T0 + dt.timedelta(minutes=m))
        for sid, db, m, hit, read, dl, mx, conn, idle, locks, err in samples
    ]
    return spark.createDataFrame(data, COUNTER_SCHEMA)


def test_metrics_percentages_and_divisors(spark):
    df = counters(spark, [
        (1, 1, 0, 75, 25, 0, 100, 120, 10, 0, None),
        (2, 1, 1, 0, 0, 0, 0, 5, 5, 0, None),
        (3, 1, 2, None, None, None, None, None, None, None, "timeout"),
    ])
    out = rows(health.health_metrics(df), "sample_id")
    assert out == [
        (1, 1, Decimal("25.00"), Decimal("10.00"), Decimal("100.00"), Decimal("3.00")),
        (2, 1, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("3.00")),
        (3, 1, None, None, None, None),
    ]


def test_counter_delta_survives_restarts_and_failures(spark):
    df = counters(spark, [
        (1, 1, 0, 1, 1, 5, 100, 1, 0, 0, None),
        (2, 1, 1, 1, 1, 7, 100, 1, 0, 0, None),
        (3, 1, 2, None, None, None, None, None, None, None, "down"),
        (4, 1, 3, 1, 1, 7, 100, 1, 0, 0, None),
        (5, 1, 4, 1, 1, 2, 100, 1, 0, 0, None),
        (6, 1, 5, 1, 1, 6, 100, 1, 0, 0, None),
        (6, 1, 5, 1, 1, 6, 100, 1, 0, 0, None),
    ])
    out = rows(health.counter_delta(health.distinct_samples(df)).select("sample_id", "deadlocks"), "sample_id")
    assert out == [(1, 0), (2, 2), (3, 0), (4, 0), (5, 2), (6, 4)]


def test_grade_boundaries_use_greater_or_equal(spark):
    # cpu 69.99, 70.00 and 85.00 with every other metric below warning
    df = counters(spark, [
        (1, 1, 0, 3001, 6999, 0, 100, 0, 0, 0, None),
        (2, 2, 0, 30, 70, 0, 100, 0, 0, 0, None),
        (3, 3, 0, 15, 85, 0, 100, 0, 0, 0, None),
        (4, 4, 0, None, None, None, None, None, None, None, "refused"),
    ])
    graded = health.graded_samples(df)
    assert rows(graded.select("sample_id", "cpu_pct", "grade"), "sample_id") == [
        (1, Decimal("69.99"), "HEALTHY"),
        (2, Decimal("70.00"), "WARNING"),
        (3, Decimal("85.00"), "CRITICAL"),
        (4, Decimal("0.00"), "CRITICAL"),
    ]


def test_availability_counts_databases_without_samples(spark):
    df = counters(spark, [
        (1, 1, 0, 1, 0, 0, 100, 1, 0, 0, None),
        (2, 1, 1, 1, 0, 0, 100, 1, 0, 0, None),
        (3, 1, 2, 1, 0, 0, 100, 1, 0, 0, None),
        (4, 1, 3, 1, 99, 0, 100, 1, 0, 0, None),
    ])
    conns = spark.createDataFrame([(1, "A"), (2, "B")], "id bigint, nombre string")
    per_db = health.availability_by_db(health.graded_samples(df), conns, AS_OF)
    assert rows(per_db, "db_id") == [(1, "A", 3, 4, Decimal("75.00")), (2, "B", 0, 1, Decimal("0.00"))]
    assert rows(health.availability_global(per_db)) == [(Decimal("37.50"), Decimal("99.90"), False)]


def test_latest_sample_breaks_ties_by_sample_id(spark):
    df = counters(spark, [(1, 1, 0, 1, 0, 0, 100, 1, 0, 0, None), (2, 1, 0, 1, 0, 0, 100, 2, 0, 0, None)])
    latest = health.latest_graded(health.graded_samples(df))
    assert rows(latest.select("sample_id")) == [(2,)]


def test_decrypt_reads_plain_and_aes_gcm_secrets(spark):
    key = bytes(range(32))
    # Made-up credentials: spark encrypts with GCM as nonce | ciphertext | tag; the stored layout
    # puts the tag right after the nonce.
    enc = spark.sql(
        "SELECT aes_encrypt(encode('s3cret-for-test', 'utf-8'), unhex('" + key.hex() + "'), 'GCM') AS b"
    ).first()["b"]
    stored = bytes(enc[:12]) + bytes(enc[-16:]) + bytes(enc[12:-16])
    corrupt = stored[:20] + bytes([stored[20] ^ 1]) + stored[21:]
    conns = spark.createDataFrame(
        [(1, bytearray(b"plain-pw"), "plain"), (2, bytearray(stored), "aes-gcm"), (3, bytearray(corrupt), "aes-gcm"),
         (4, bytearray(stored[:20]), "aes-gcm"), (5, bytearray(b"\xff\xfe"), "plain"), (6, bytearray(b"x"), "rot13")],
        "id bigint, password_ciphertext binary, password_algo string",
    )
    out = rows(health.decrypt_secrets(conns, key), "id")
    assert out == [(1, "plain-pw"), (2, "s3cret-for-test"), (3, None), (4, None), (5, None), (6, None)]
    assert rows(health.decrypt_secrets(conns, None), "id")[1] == (2, None)


LOG_SCHEMA = "id bigint, db_id bigint, query_text string, duration_ms decimal(14,3), execution_plan string, created_at timestamp"


def test_speed_class_boundaries(spark):
    df = spark.createDataFrame(
        [(i, 1, "select 1", Decimal(v), None, T0) for i, v in enumerate(["99.999", "100", "500", "2000", "0"])], LOG_SCHEMA
    )
    assert [r[3] for r in rows(workload.query_speed_class(df), "id")] == ["FAST", "MEDIUM", "SLOW", "CRITICAL", "FAST"]


def test_explainable_statements(spark):
    texts = [
        "  SELECT * FROM t  ", "select * from t where id = $1", "VACUUM t", "BEGIN; UPDATE t SET a = 1; COMMIT",
        "with x as (select 1) select * from x", "SELECT * FROM dropped_items", "", "EXPLAIN SELECT 1", "x" * 5 + "select",
    ]
    df = spark.createDataFrame([(i, 1, t, Decimal(1), None, T0) for i, t in enumerate(texts)], LOG_SCHEMA)
    kept = rows(workload.explainable_statements(df), "id")
    assert kept == [(0, "SELECT * FROM t"), (4, "with x as (select 1) select * from x"), (5, "SELECT * FROM dropped_items")]


def test_plan_index_search_is_pre_order(spark):
    plan_children_first = json.dumps([{"Plan": {"Plans": [{"Index Name": "child_ix"}], "Index Name": "root_ix"}}])
    nested = json.dumps({"Plan": {"Node Type": "Hash Join", "Plans": [
        {"Plans": [{"InitPlan": [{"Index Name": ""}]}]},
        {"SubPlans": [{"Index Name": "deep_ix"}]},
    ], "InitPlan": [{"Index Name": "init_ix"}]}})
    df = spark.createDataFrame(
        [(1, 1, "q", Decimal(1), plan_children_first, T0), (2, 1, "q", Decimal(1), nested, T0),
         (3, 1, "q", Decimal(1), "{not json", T0), (4, 1, "q", Decimal(1), None, T0)],
        LOG_SCHEMA,
    )
    assert rows(workload.plan_first_index(df), "id") == [(1, "root_ix"), (2, "deep_ix"), (3, None), (4, None)]


def test_plan_total_time_reads_array_plans_only(spark):
    arr = json.dumps([{"Plan": {"Actual Total Time": 250.5}}])
    bare = json.dumps({"Plan": {"Actual Total Time": 999}})
    df = spark.createDataFrame(
        [(1, 1, "q", Decimal("100"), arr, T0), (2, 1, "q", Decimal("100"), bare, T0), (3, 1, "q", Decimal("300"), arr, T0)], LOG_SCHEMA
    )
    assert rows(workload.plan_total_ms(df), "id") == [(1, 250.5, 250.5), (2, 0.0, 100.0), (3, 250.5, 300.0)]


def test_optimization_gain_examples(spark):
    fixes = spark.createDataFrame(
        [(1, 10, Decimal("200"), Decimal("50")), (2, 10, Decimal("100"), Decimal("150")), (3, 11, Decimal("0"), Decimal("5"))],
        "id bigint, query_log_id bigint, duration_before_ms decimal(14,3), duration_after_ms decimal(14,3)",
    )
    assert [r[2] for r in rows(workload.optimization_gain(fixes), "id")] == [Decimal("75.00"), Decimal("-50.00"), Decimal("0.00")]


def test_rows_per_call_rounds_half_even(spark):
    stats = spark.createDataFrame(
        [(1, 1, "select a", 2, 5, Decimal("10")), (1, 2, "select b", 2, 7, Decimal("20")), (1, 3, "SELECT pg_stat_statements", 1, 1, Decimal("99"))],
        "db_id bigint, source_queryid bigint, query string, calls bigint, total_rows bigint, mean_ms decimal(18,7)",
    )
    assert rows(workload.top_statements(stats).select("source_queryid", "rows_per_call"), "source_queryid") == [(1, 2), (2, 4)]


TX_SCHEMA = "id bigint, db_id bigint, session string, operacion string, inicio timestamp, fin timestamp, wait_time int, lock_type string"


def test_measured_wait_drops_sub_millisecond_remainders(spark):
    tx = spark.createDataFrame(
        [(1, 1, "app-1", "SELECT", T0, T0 + dt.timedelta(microseconds=1999), 5, "SHARED")], TX_SCHEMA
    )
    assert rows(concurrency.transaction_wait(tx)) == [(1, 1, 5)]


def test_new_deadlock_events_are_idempotent(spark):
    tx = spark.createDataFrame(
        [(1, 1, "s", "UPDATE", T0, T0, 1, "DEADLOCK"), (2, 1, "s", "UPDATE", T0, T0, 1, "DEADLOCK"), (3, 1, "s", "UPDATE", T0, T0, 1, "SHARED")],
        TX_SCHEMA,
    )
    recorded = spark.createDataFrame([(1,), (None,)], "tx_log_id bigint")
    new = concurrency.new_deadlock_events(tx, recorded)
    assert rows(new.select("tx_log_id")) == [(2,)]
    after = recorded.unionByName(new.select("tx_log_id"))
    assert concurrency.new_deadlock_events(tx, after).count() == 0


def test_concurrency_window_excludes_its_start(spark):
    tx = spark.createDataFrame(
        [(1, 1, "s", "UPDATE", AS_OF, AS_OF - dt.timedelta(hours=24), 10, "DEADLOCK"),
         (2, 1, "s", "UPDATE", AS_OF, AS_OF - dt.timedelta(hours=23), 3, "TIMEOUT"),
         (3, 1, "s", "UPDATE", AS_OF, AS_OF, 4, "SHARED")],
        TX_SCHEMA,
    )
    assert rows(concurrency.concurrency_summary(tx, AS_OF)) == [(2, 0, 1, 4)]
    empty = tx.filter("false")
    assert rows(concurrency.concurrency_summary(empty, AS_OF)) == [(0, 0, 0, None)]


HIST_SCHEMA = (
    "id bigint, db_id bigint, kind string, local_path string, remote_url string, notes string, included_tables string, "
    "purged boolean, created_at timestamp, rto_observed_sec double, cloud_object_key string, retention_until timestamp, size_mb decimal(14,4)"
)


def history(spark, items):
    """items: (id, kind, seconds, local, remote, notes, tables, purged)."""
    data = [
        (i, 1, k, loc, rem, notes, tables, purged, T0 + dt.timedelta(seconds=s), None, None, None, Decimal(1))
        for i, k, s, loc, rem, notes, tables, purged in items
    ]
    return spark.createDataFrame(data, HIST_SCHEMA)


def test_rpo_gap_and_lineage_example(spark):
    h = history(spark, [
        (1, "FULL", 0, "/b/1", None, None, "a,b", False),
        (2, "INC", 600, "/b/2", None, None, "a", False),
        (3, "DIFF", 900, "/b/3", None, None, "b", False),
        (4, "INC", 1200, "/b/4", None, None, "a", False),
    ])
    gaps = rows(backups.backup_rpo_gap(h).select("id", "rpo_gap_sec", "sla_met"), "id")
    assert gaps == [(1, None, True), (2, 600.0, True), (3, 900.0, True), (4, 1200.0, False)]
    lineage = rows(backups.backup_lineage(h).select("id", "depends_on_id", "parent_full_id"), "id")
    assert lineage == [(1, None, None), (2, 1, 1), (3, 1, 1), (4, 3, 1)]
    chain = rows(backups.restore_chain(h).select("step", "id"), "step")
    assert chain == [(1, 1), (2, 2), (3, 3), (4, 4)]
    tables = rows(backups.restore_tables(backups.restore_chain(h)), "table_name")
    assert tables == [(1, "a", 4, "INC"), (1, "b", 3, "DIFF")]


def test_partials_before_any_full_are_dropped_and_skips_leave_the_chain(spark):
    h = history(spark, [
        (1, "INC", 0, "/b/1", None, None, "a", False),
        (2, "FULL", 10, "/b/2", None, None, "a", False),
        (3, "DIFF", 20, "/b/3", None, "please SKIP", "a", False),
        (4, "INC", 30, None, None, None, "a", False),
        (5, "FULL", 40, None, "", None, "a", False),
    ])
    assert rows(backups.backup_lineage(h).select("id"), "id") == [(2,), (3,), (4,), (5,)]
    assert rows(backups.restore_chain(h).select("id"), "id") == [(2,)]


def test_dirty_flags_follow_clearing_backups(spark):
    h = history(spark, [(1, "FULL", 0, "/b", None, None, "t", False), (2, "DIFF", 200, "/b", None, None, " t ", False)])
    changes = spark.createDataFrame([(1, "t", T0 + dt.timedelta(seconds=100))], "db_id bigint, table_name string, ts timestamp")
    assert rows(backups.dirty_tables(changes, h).select("touched_since_full", "touched_since_any")) == [(False, True)]


def test_retention_purge_is_idempotent(spark):
    h = history(spark, [(1, "FULL", 0, "/b", None, None, "t", False), (2, "FULL", 0, None, None, None, "t", False)])
    once = backups.retention_purge(h, T0 + dt.timedelta(days=400))
    assert rows(once, "id") == [(1, True, True), (2, False, False)]
    h2 = h.join(once.select("id", "purged_after"), "id").withColumn("purged", F.col("purged_after")).drop("purged_after")
    assert rows(backups.retention_purge(h2, T0 + dt.timedelta(days=400)).select("newly_purged"), "newly_purged") == [(False,), (False,)]


def test_cpu_rule_is_strictly_greater(spark):
    latest = spark.createDataFrame(
        [(1, Decimal("85.00"), Decimal("0"), 0), (2, Decimal("85.01"), Decimal("0"), 0)],
        "db_id bigint, cpu_pct decimal(5,2), memory_pct decimal(5,2), connections bigint",
    )
    conns = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, nombre string")
    hits = alerts.alert_metric_threshold(latest, conns, alerts.rules_frame(spark))
    assert rows(hits.select("rule_id", "db_id", "value")) == [(1, 2, 85.01)]


def test_cooldown_matches_null_databases(spark):
    hits = spark.createDataFrame(
        [(2, None, None, 5.0, "c", "m"), (1, 7, "db", 90.0, "c", "m"), (1, 8, "db", 90.0, "c", "m")],
        "rule_id bigint, db_id bigint, engine_name string, value double, condition_text string, message string",
    )
    log = spark.createDataFrame(
        [(2, None, "OPEN", AS_OF - dt.timedelta(seconds=100)), (1, 7, "RESOLVED", AS_OF - dt.timedelta(seconds=10)),
         (1, 8, "ACKNOWLEDGED", AS_OF - dt.timedelta(seconds=400))],
        "rule_id bigint, db_id bigint, status string, triggered_at timestamp",
    )
    assert rows(alerts.alert_cooldown(hits, log, alerts.rules_frame(spark), AS_OF).select("rule_id", "db_id"), "db_id") == [(1, 7), (1, 8)]


def test_sustained_breach_fires_after_hold(spark):
    graded = spark.createDataFrame(
        [(i, 1, T0 + dt.timedelta(seconds=s), Decimal(c), 0, "HEALTHY") for i, (s, c) in enumerate([(0, 90), (60, 90), (119, 90), (121, 90), (180, 10), (240, 95)])],
        "sample_id bigint, db_id bigint, capture_time timestamp, cpu_pct decimal(5,2), connections bigint, grade string",
    )
    fired = rows(alerts.sustained_breach(graded).filter("alertname = 'HighCpu'").select("run_start", "fired_at"))
    assert fired == [(T0.replace(tzinfo=None), (T0 + dt.timedelta(seconds=121)).replace(tzinfo=None))]


def test_webhook_items(spark):
    # Made-up monitoring webhook payload.
    payload = json.dumps({"alerts": [{"status": "resolved"}, {"labels": {"severity": "Critical"}}, {}]})
    df = spark.createDataFrame([(1, payload)], "payload_id bigint, payload string")
    out = rows(alerts.webhook_alerts(df).select("pos", "severity", "condition_text"), "pos")
    assert out == [(1, "CRITICAL", "Alertmanager"), (2, "WARNING", "Alertmanager")]


def test_resolve_twice_changes_nothing(spark):
    log = spark.createDataFrame(
        [(10, "OPEN", None), (20, "RESOLVED", T0), (21, "OPEN", None)], "id bigint, status string, resolved_at timestamp"
    )
    ids = spark.createDataFrame([(10,), (20,)], "id bigint")
    once = alerts.resolve_alerts(log, ids, AS_OF)
    assert rows(once, "id") == [(10, "RESOLVED", AS_OF.replace(tzinfo=None)), (20, "RESOLVED", T0.replace(tzinfo=None)), (21, "OPEN", None)]
    assert rows(alerts.resolve_alerts(once, ids, AS_OF), "id") == rows(once, "id")


def test_lag_grade_boundaries_and_scenarios(spark):
    samples = spark.createDataFrame(
        [(i, 1, v, lab, T0 + dt.timedelta(seconds=i), "streaming" if v is not None else None)
         for i, (v, lab) in enumerate([(2.0, "base"), (2.01, None), (19.99, "burst"), (20.0, None), (None, None)])],
        "id bigint, primary_id bigint, lag_seconds double, scenario_label string, captured_at timestamp, standby_state string",
    )
    out = rows(replication.graded_lag(samples).select("id", "lag", "no_standby", "grade", "scenario"), "id")
    assert out == [
        (0, 2.0, False, "ACCEPTABLE", "base"),
        (1, 2.01, False, "WARNING", "base"),
        (2, 19.99, False, "WARNING", "burst"),
        (3, 20.0, False, "CRITICAL", "burst"),
        (4, 0.0, True, "ACCEPTABLE", "burst"),
    ]


def test_cache_ratio_example(spark):
    ev = spark.createDataFrame(
        [(1, "HIT", Decimal("40"), AS_OF), (2, "HIT", Decimal("42"), AS_OF), (3, "MISS", Decimal("400"), AS_OF),
         (4, "MISS", Decimal("1"), AS_OF - dt.timedelta(hours=24))],
        "id bigint, outcome string, latency_ms decimal(14,3), created_at timestamp",
    )
    assert rows(replication.cache_hit_ratio(ev, AS_OF)) == [(2, 1, Decimal("0.6667"), Decimal("41.000"), Decimal("400.000"))]
    assert rows(replication.cache_hit_ratio(ev.filter("false"), AS_OF)) == [(0, 0, None, None, None)]


def test_lag_history_returns_latest_polls_oldest_first(spark):
    samples = spark.createDataFrame(
        [(i, 1 + i % 2, float(i), None, T0 + dt.timedelta(minutes=i), "s") for i in range(10)],
        "id bigint, primary_id bigint, lag_seconds double, scenario_label string, captured_at timestamp, standby_state string",
    )
    out = rows(replication.lag_history(samples, n=3).select("primary_id", "pos", "id"), "primary_id", "pos")
    assert out == [(1, 1, 4), (1, 2, 6), (1, 3, 8), (2, 1, 5), (2, 2, 7), (2, 3, 9)]
