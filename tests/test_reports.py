"""Monthly, cohort, incident, disk and demo reports: results worked out by hand and laws that must hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeops.operators import analysis, health, incidents
from lakeops.operators import sales as sales_operators
from lakeops.plans import operations, sales

from .conftest import rows

AS_OF = dt.datetime(2026, 6, 1)


def test_cohorts_by_first_purchase(spark):
    bought = [(1, "2025-12-31", 10), (1, "2026-01-01", 20), (1, "2026-01-31", 5), (2, "2025-12-01", 1), (3, "2025-12-05", 2), (3, "2026-12-05", 2), (None, "2025-01-01", 9), (4, "2026-01-09", None)]
    silver = spark.createDataFrame([(c, dt.date.fromisoformat(d), None if t is None else Decimal(t)) for c, d, t in bought], "id_cliente long, fecha date, total_venta decimal(18,2)")
    december, january = dt.date(2025, 12, 1), dt.date(2026, 1, 1)
    assert rows(analysis.customer_cohorts(silver), "cohorte", "meses") == [
        (december, 0, 3, Decimal(13), Decimal(100)), (december, 1, 1, Decimal(25), Decimal("33.33")), (december, 12, 1, Decimal(2), Decimal("33.33")),
        (january, 0, 1, Decimal(0), Decimal(100)),
    ]


def test_net_revenue_adds_up_to_the_month_mart(spark, small):
    report = sales.net_revenue_report(spark, small)
    gross = report.select("anio", "mes", (F.col("total_ventas") + F.col("total_devuelto")).cast("decimal(18,2)"))
    assert rows(gross, "anio", "mes") == rows(sales.sales_by_month(spark, small), "anio", "mes")
    assert report.filter("devoluciones > 0 and total_neto < total_ventas").count() > 0


def test_refunds_are_web_sales_with_a_refund_line(spark):
    """A made-up sale id is refunded by any of its lines, but a shop sale with the same id stays a sale."""
    shop_columns = "id_venta long, fecha string, id_cliente long, pais string, sucursal string, producto string, categoria string, cantidad string, precio_unitario string, canal string, metodo_pago string, loaded_at timestamp"
    shop = spark.createDataFrame([(3, "2026-01-05", 1, "A", "S", "P", "C", "1", "7.00", None, None, AS_OF)], shop_columns)
    line = '{{"id_venta": {}, "fecha": "2026-01-0{}", "cantidad": 1, "precio_unitario": 2.5, "evento": "{}"}}'
    sent = [(1, 1, "compra_web"), (1, 2, "reembolso_web"), (2, 1, "Reembolso_web"), (3, 1, "reembolso_web")]
    web = spark.createDataFrame([(i, AS_OF, line.format(*s)) for i, s in enumerate(sent)], "record_id long, received_at timestamp, line string")
    fleet = spark.createDataFrame([], "record_id long, src_file string, xml string")
    assert rows(sales_operators.net_revenue_report(shop, web, fleet)) == [(2026, 1, 2, 1, Decimal("9.50"), Decimal("2.50"), Decimal("7.00"))]


def test_incidents_close_after_an_hour(spark):
    def at(minutes, micros=0):
        return AS_OF + dt.timedelta(minutes=minutes, microseconds=micros)

    events = [(1, at(0), "muestras"), (1, at(60), "deadlocks"), (1, at(120, 1), "retrasos"), (1, at(125), "retrasos"), (2, at(30), "sentencias"), (2, at(30), "sentencias")]
    raised = [(1, at(-1)), (1, at(0)), (1, at(120)), (1, at(120, 1)), (1, at(185)), (1, at(185, 1)), (None, at(0)), (2, at(90)), (3, at(0))]
    report = incidents.fleet_incident_report(
        spark.createDataFrame(events, "db_id long, at timestamp, kind string"), spark.createDataFrame(raised, "db_id long, triggered_at timestamp")
    )
    assert rows(report, "db_id", "inicio") == [
        (1, at(0), at(60), 1, 1, 0, 0, 2), (1, at(120, 1), at(125), 0, 0, 0, 2, 2), (2, at(30), at(30), 0, 0, 2, 0, 1),
    ]


def test_disk_trend_is_exact_in_any_order(spark):
    made = [(k, 1, AS_OF - dt.timedelta(days=k), (1000 - 2 * k) * 1048576, None) for k in range(31)]
    made += [(90, 1, AS_OF - dt.timedelta(days=30, seconds=1), 1, None), (91, 1, AS_OF, None, "timeout"), made[0], (50, 2, AS_OF, 1048576, None), (51, 2, AS_OF, 3145728, None)]
    made += [(60, 3, AS_OF - dt.timedelta(days=1), 90 * 1048576, None), (61, 3, AS_OF, 80 * 1048576, None)]
    columns = "sample_id long, db_id long, capture_time timestamp, disk_bytes long, collect_error string"
    others = {c: F.lit(1) for c in ("blks_hit", "blks_read", "idle_tx", "max_conn", "conn_count")}
    databases = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")

    def report(samples):
        return rows(health.disk_growth_forecast(spark.createDataFrame(samples, columns).withColumns(others), databases, AS_OF), "db_id")

    got = report(made)
    assert got == report(made[::-1])
    assert got[0][:3] == (1, 31, Decimal("1000.00")) and got[0][3:] == pytest.approx((2.0, 1180.0))
    assert got[1:] == [(2, 2, Decimal("3.00"), None, None), (3, 2, Decimal("80.00"), pytest.approx(-10.0), 0.0), (4, 0, None, None, None)]


def test_demo_rows_are_added_once(spark, small, tmp_path):
    folder = str(tmp_path / "demo")
    first = rows(operations.demo_telemetry_fill_to(spark, small, folder), "db_id")
    assert any(r[1] for r in first) and not all(r[1] for r in first)
    assert rows(operations.demo_telemetry_fill_to(spark, small, folder), "db_id") == first
