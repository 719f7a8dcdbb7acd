"""Ledgers, table maintenance, trips and assignment."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lakeops.operators import tables
from tests.conftest import rows

T0 = dt.datetime(2026, 1, 1)
MOVE_SCHEMA = "id bigint, producto_id bigint, ts timestamp_ntz, tipo string, cantidad decimal(18,2), is_inflow boolean"


def moves(spark, items):
    return spark.createDataFrame(
        [(i, p, T0 + dt.timedelta(minutes=m), "in" if inflow else "out", Decimal(q), inflow) for i, p, m, q, inflow in items], MOVE_SCHEMA
    )


def brute_force(items):
    balances, out = {}, {}
    for i, p, m, q, inflow in sorted(items, key=lambda x: (x[2], x[0])):
        b = balances.get(p, 0)
        q = int(Decimal(q) * 100)
        if inflow:
            b += q
            ok = True
        elif b >= q:
            b -= q
            ok = True
        else:
            ok = False
        balances[p] = b
        out[i] = (ok, Decimal(b) / 100)
    return out


def test_insert_if_absent_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a")], "k bigint, v string")
    source = spark.createDataFrame([(1, "z"), (2, "b"), (2, "b")], "k bigint, v string")
    once = tables.insert_if_absent(target, source, ["k"])
    assert rows(once, "k") == [(1, "a", False), (2, "b", True)]
    twice = tables.insert_if_absent(once.drop("added"), source, ["k"])
    assert rows(twice.filter("added")) == []


def test_upsert_keeps_first_load_time(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    target = spark.createDataFrame([(1, "2", t0, t0), (2, "3", t0, t0)], "id bigint, q string, loaded_at timestamp, first_loaded_at timestamp")
    source = spark.createDataFrame([(1, "5", t1), (3, "1", t1)], "id bigint, q string, loaded_at timestamp")
    out = rows(tables.upsert_by_key(target, source, ["id"], "loaded_at", "first_loaded_at"), "id")
    assert out == [(1, "update", "5", t1, t0), (2, "keep", "3", t0, t0), (3, "insert", "1", t1, t1)]


def test_latest_row_per_key_ties_to_smallest_remaining(spark):
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(1, "b", t), (1, "a", t), (1, None, t), (1, "z", t - dt.timedelta(days=1))], "id bigint, q string, loaded_at timestamp")
    assert rows(tables.latest_row_per_key(df, ["id"], "loaded_at")) == [(1, "a", t)]


def test_patch_keeps_old_values_for_null_fields(spark):
    target = spark.createDataFrame([(1, 5.0, "old"), (2, 6.0, "keep")], "id bigint, rto double, notes string")
    patches = spark.createDataFrame([(1, None, "new")], "id bigint, rto double, notes string")
    assert rows(tables.patch_rows(target, patches, ["id"]), "id") == [(1, 5.0, "new"), (2, 6.0, "keep")]


def test_snapshot_diff_and_replay(spark):
    base = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0)], "k bigint, n string, v double")
    current = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 4.0), (4, "d", 5.0)], "k bigint, n string, v double")
    diff = tables.snapshot_diff(base, current, ["k"])
    assert rows(diff, "k") == [(3, "changed"), (4, "inserted")]
    deleted = spark.createDataFrame([(9, "x", 0.0)], "k bigint, n string, v double")
    layers = [tables.as_layer(base.unionByName(deleted)), tables.as_layer(current.join(diff, "k", "left_semi")).unionByName(tables.as_layer(deleted, deleted=True))]
    rebuilt = tables.replay_changes(layers, ["k"])
    assert rows(tables.multiset_equal(rebuilt, current)) == [(True,)]
