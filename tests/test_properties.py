"""Properties: results do not depend on how the input is partitioned, and order-dependent
operators agree with brute-force versions on generated inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeops.operators import analysis, health, sales
from lakeops.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_does_not_depend_on_input_partitioning(spark, tiny):
    pos, web, fleet = (read_table(spark, tiny, n) for n in ("pos_feed", "web_feed", "fleet_feed"))
    base = sales.silver_sales(pos, web, fleet)
    shuffled = sales.silver_sales(pos.repartition(7), web.repartition(3), fleet.repartition(5))
    assert _same(base, shuffled)


def test_grading_does_not_depend_on_arrival_order(spark, tiny):
    counters = read_table(spark, tiny, "health_counters")
    base = sorted(tuple(r) for r in health.graded_samples(counters).collect())
    reordered = sorted(tuple(r) for r in health.graded_samples(counters.orderBy("received_at").repartition(6)).collect())
    assert base == reordered


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=40))
def test_pareto_matches_brute_force(spark, totals):
    data = [
        ("csv", i + 1, dt.date(2025, 1, 1), i % 9, "P", None, "p", "C", 1, float(t), None, None, Decimal(t), 2025, 1)
        for i, t in enumerate(totals)
    ]
    silver = spark.createDataFrame(
        data,
        "fuente string, id_venta bigint, fecha date, id_cliente bigint, pais string, sucursal string, producto string, "
        "categoria string, cantidad int, precio_unitario double, canal string, metodo_pago string, total_venta decimal(18,2), "
        "anio int, mes int",
    )
    per_customer: dict[int, int] = {}
    for i, t in enumerate(totals):
        per_customer[i % 9] = per_customer.get(i % 9, 0) + t
    got = {r["id_cliente"]: r["acumulado"] for r in analysis.pareto_curve(silver).collect()}
    assert got == {c: Decimal(sum(v for v in per_customer.values() if v >= t)) for c, t in per_customer.items()}
    revenue = sum(totals)
    below = sum(1 for c, t in per_customer.items() if got[c] < Decimal("0.8") * revenue)
    assert analysis.pareto_count(silver).first()["clientes"] == max(1, below + 1)
