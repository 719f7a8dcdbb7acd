"""Each job that has reference SQL returns the same rows as that SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from lakeops.plans import fleet, operations, workload
from lakeops.plans.reference_sql import reference_sql

TABLES = [
    "pos_feed", "web_feed", "fleet_feed", "db_connections", "health_counters", "query_log", "query_fixes",
    "tx_log", "deadlock_events", "backup_history", "lag_samples", "alert_log", "monitor_log", "control_changes", "orders", "customer", "events",
]


def _job(name):
    for module in (fleet, workload, operations):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, small, duck, name):
    expected = sorted((tuple(_norm(v) for v in r) for r in duck.execute(reference_sql()[name]).fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in _job(name)(spark, small).collect()), key=_key)
    assert len(got) == len(expected)
    assert got == expected
