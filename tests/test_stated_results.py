"""Results worked out by hand on small rows: ties, nulls, window edges, and jobs that run twice."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeops.operators import alerts, analysis, generators, health, marts, replication
from lakeops.plans import operations, sales
from lakeops.sources import files
from lakeops.sources.feeds import parse_fleet_xml

from .conftest import rows

AS_OF = dt.datetime(2026, 6, 1)


def ago(**parts):
    return AS_OF - dt.timedelta(**parts)


@pytest.fixture(scope="module")
def silver(spark):
    made = [
        (1, 10, "A", "x", 2, Decimal("100.00")), (2, 10, "B", "y", 1, Decimal("50.00")),
        (3, 11, "A", "x", 1, Decimal("150.00")), (4, None, "A", "x", 1, Decimal("500.00")), (5, 12, "B", "y", 3, None),
    ]
    df = spark.createDataFrame(made, "id_venta long, id_cliente long, producto string, categoria string, cantidad int, total_venta decimal(18,2)")
    return df.withColumn("fecha", F.lit("2026-01-01").cast("date"))


def test_customer_rankings(spark, silver):
    assert rows(analysis.top_customer(silver)) == [(10, Decimal("150.00"))]
    assert rows(analysis.top_spenders_sql(spark, silver, 2)) == [(10, Decimal("150.00"), 2), (11, Decimal("150.00"), 1)]
    assert rows(analysis.customer_avg_ticket(silver, 2)) == [(11, Decimal("150.00"), 1), (10, Decimal("75.00"), 2)]


def test_sale_and_product_rankings(silver):
    assert rows(analysis.top_sales(silver, 2).select("id_venta", "total_venta")) == [(4, Decimal("500.00")), (3, Decimal("150.00"))]
    assert rows(marts.top_products(silver)) == [("A", "x", 4, Decimal("750.00")), ("B", "y", 4, Decimal("50.00"))]


def test_worst_lag_of_each_poll(spark):
    t0, t1, t2 = ago(hours=3), ago(hours=2), ago(hours=1)
    log = spark.createDataFrame(
        [
            (1, "POLL", 1, t0, None, None, None, None, None), (2, "POLL", 1, t2, None, None, None, None, None), (3, "SCENARIO", 1, t1, None, None, None, None, "load"),
            (4, "STANDBY", 1, t2, 2, "b/32", "streaming", 5.0, None), (5, "STANDBY", 1, t2, 2, "c", "catchup", 5.0, None), (6, "STANDBY", 1, t2, 2, "d", "x", None, None),
            (7, "POLL", 2, t2, None, None, None, None, None), (8, "STANDBY", 2, t2, 7, None, None, None, None),
        ],
        "id long, kind string, db_id long, noted_at timestamp, poll_id long, client_addr string, state string, replay_lag_sec double, scenario string",
    )
    assert rows(replication.worst_replica_lag(log), "id") == [
        (1, 1, t0, 0.0, "no_standby", None, None), (2, 1, t2, 5.0, "streaming", "b", "load"), (7, 2, t2, 0.0, None, "unknown", None),
    ]


def test_dashboard_counts_its_windows(spark):
    samples = spark.createDataFrame([(ago(hours=6), 9.0), (ago(hours=5), 2.0), (AS_OF, 4.0)], "captured_at timestamp, lag_seconds double")
    cache = spark.createDataFrame(
        [("HIT", 1.0, ago(hours=1)), ("HIT", 1.0, ago(hours=2)), ("MISS", 9.0, AS_OF), ("MISS", 9.0, ago(hours=24))], "outcome string, latency_ms double, created_at timestamp"
    )
    assert rows(replication.dashboard_summary(samples, cache, AS_OF)) == [(2, 3.0, AS_OF, 2, 1, Decimal("0.6667"))]
    assert rows(replication.dashboard_summary(samples.limit(0), cache.limit(0), AS_OF)) == [(0, 0.0, None, 0, 0, Decimal("0.0000"))]


def test_series_history_and_gauges(spark):
    graded = spark.createDataFrame(
        [(s, 1, ago(minutes=m), 10.0 * s, 5.0, 7, g) for s, m, g in ((1, 3, "HEALTHY"), (2, 2, "WARNING"), (3, 2, "CRITICAL"))] + [(4, 9, AS_OF, 1.0, 1.0, 1, "HEALTHY")],
        "sample_id long, db_id long, capture_time timestamp, cpu_pct double, memory_pct double, connections long, grade string",
    )
    names = spark.createDataFrame([(1, "main")], "id long, nombre string")
    series = health.performance_series(graded, names)
    assert rows(series.select("sample_id", "nombre"), "sample_id") == [(1, "main"), (2, "main"), (3, "main")]
    assert rows(health.metric_history(graded, 2).select("db_id", "pos", "sample_id"), "db_id", "pos") == [(1, 1, 2), (1, 2, 3), (9, 1, 4)]
    gauges = health.health_gauges(series.filter("sample_id = 3"))
    assert rows(gauges, "metrica") == [(1, "main", "connections", 7.0), (1, "main", "cpu_pct", 30.0), (1, "main", "health_grade", 2.0)]


def changed_rule(spark, rule_id, **changes):
    rules = alerts.rules_frame(spark)
    return rules.withColumns({c: F.when(F.col("id") == rule_id, F.lit(v)).otherwise(F.col(c)).cast(rules.schema[c].dataType) for c, v in changes.items()})


def test_connection_pressure_is_strict(spark):
    latest = spark.createDataFrame([(1, 200), (2, 201)], "db_id long, connections long")
    names = spark.createDataFrame([(1, "one"), (2, "two")], "id long, nombre string")
    assert rows(alerts.alert_conn_pressure(latest, names, alerts.rules_frame(spark)).select("rule_id", "db_id", F.round("value", 2))) == [(6, 2, 80.4)]


def test_rules_set_their_own_window_and_cooldown(spark):
    events = spark.createDataFrame([(ago(minutes=m),) for m in (0, 10, 59, 59, 60)], "detected_at timestamp")
    value = lambda rules: [r.value for r in alerts.alert_deadlock_window(events, rules, AS_OF).collect()]
    assert value(alerts.rules_frame(spark)) == [4.0] and value(changed_rule(spark, 2, window_minutes=61)) == [5.0]
    assert value(changed_rule(spark, 2, window_minutes=30)) == value(changed_rule(spark, 2, enabled=False)) == []

    gaps = spark.createDataFrame([("FULL", False, ago(hours=30)), ("FULL", True, AS_OF), ("INC", False, AS_OF)], "kind string, sla_met boolean, created_at timestamp")
    assert alerts.alert_backup_sla(gaps, alerts.rules_frame(spark), AS_OF).count() == 0
    assert [r.value for r in alerts.alert_backup_sla(gaps, changed_rule(spark, 3, window_minutes=2000), AS_OF).collect()] == [1.0]

    hits = spark.createDataFrame([(1, 7), (2, None)], "rule_id long, db_id long")
    log = spark.createDataFrame([(1, 7, "OPEN", ago(seconds=400)), (2, None, "OPEN", ago(seconds=400))], "rule_id long, db_id long, status string, triggered_at timestamp")
    assert alerts.alert_cooldown(hits, log, alerts.rules_frame(spark), AS_OF).count() == 2
    assert rows(alerts.alert_cooldown(hits, log, changed_rule(spark, 2, cooldown_sec=600), AS_OF)) == [(1, 7)]


def test_second_alert_cycle_adds_nothing(spark, small, tmp_path):
    table = str(tmp_path / "alert_log")
    files.write_layer(spark.read.parquet(f"{small}/alert_log.parquet"), table)
    rules = changed_rule(spark, 4, threshold_num=-1.0)
    before = spark.read.parquet(table).count()
    assert [r.rule_id for r in operations.alert_engine_run(spark, small, table, rules=rules).collect()] == [4]
    assert operations.alert_engine_run(spark, small, table, rules=rules).count() == 0
    assert spark.read.parquet(table).count() == before + 1


def test_second_replication_poll_adds_nothing(spark, tiny, tmp_path):
    first = operations.replication_monitor_into(spark, tiny, str(tmp_path / "lag")).count()
    assert operations.replication_monitor_into(spark, tiny, str(tmp_path / "lag")).count() == first > 0


def test_exported_elements_keep_their_text(spark, tmp_path):
    # Made-up fleet records: a decimal comma, an entity, and one that is cut off.
    records = [
        (1, "<venta><id_venta>7</id_venta><producto>A &amp; B</producto><precio_unitario>12,50</precio_unitario></venta>", "f"),
        (2, "<venta><id_venta>8</id_venta>", "f"),
    ]
    parsed = parse_fleet_xml(spark.createDataFrame(records, "record_id long, xml string, src_file string"), keep_text=True)
    files.write_xml_document(sales.venta_elements(parsed), str(tmp_path / "xml"), "telemetria_flota", "venta")
    back = files.read_xml_rows(spark, str(tmp_path / "xml"), "venta", sales.VENTA_XML_SCHEMA)
    assert rows(back.select("id_venta", "producto", "precio_unitario", "monto")) == [("7", "A & B", "12,50", None)]


def test_loan_book_references_resolve(spark):
    book = generators.generate_loan_book(spark.range(1, 41))
    assert {n: t.count() for n, t in book.items()} == {"user_state": 40, "loan_request": 80, "loan": 60, "disbursal": 60, "payback": 180}
    for child, parent, key in (("loan_request", "user_state", "user_id"), ("loan", "loan_request", "loan_request_id"), ("disbursal", "loan", "loan_id"), ("payback", "loan", "loan_id")):
        assert book[child].join(book[parent], key, "left_anti").count() == 0
    dated = book["payback"].join(book["loan"].select("loan_id", "granted_on"), "loan_id")
    assert dated.filter("paid_on > granted_on").count() == 180 and book["payback"].select("reference").distinct().count() == 180


def test_telemetry_per_database(spark):
    made = generators.generate_telemetry(spark.createDataFrame([(3,), (4,)], "id long"), AS_OF)
    assert {n: t.count() for n, t in made.items()} == {"db_metrics": 168, "tx_log": 1000, "query_log": 24}
    assert made["tx_log"].filter("fin > inicio").count() == 1000
    assert made["db_metrics"].agg(F.min("capture_time"), F.max("capture_time")).first() == (ago(hours=166), AS_OF)


def test_silver_reports_its_sources(spark, tiny, tmp_path):
    built = sales.silver_sales_build_to(spark, tiny, str(tmp_path / "silver"))
    report = {r.fuente: r.filas for r in spark.read.parquet(str(tmp_path / "silver_by_source")).collect()}
    assert len(report) == 3 and sum(report.values()) == built.count()
