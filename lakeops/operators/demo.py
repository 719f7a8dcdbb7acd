"""Demo telemetry for databases that have none, so that no dashboard is empty."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.operators.generators import generate_telemetry
from lakeops.operators.health import distinct_samples

TABLES = ("db_metrics", "tx_log", "query_log")
SLOW_MS = 500


def without_telemetry(databases: DataFrame, telemetry: Iterable[DataFrame]) -> DataFrame:
    """Databases whose id is the ``db_id`` of no telemetry row."""
    out = databases.select("id")
    for rows in telemetry:
        out = out.join(rows.select(F.col("db_id").alias("id")).distinct(), "id", "left_anti")
    return out


def fill_tables(empty: DataFrame, folder: str, as_of: dt.datetime) -> None:
    """Append demo rows of ``empty`` databases to the tables below ``folder``, each table those it lacks."""
    spark = empty.sparkSession
    for name, made in generate_telemetry(empty, as_of).items():
        path = f"{folder}/{name}"
        made.limit(0).write.mode("append").parquet(path)  # a first run, or one without empty databases, has a table too
        filled = spark.read.parquet(path).select("db_id").distinct()
        made.join(filled, "db_id", "left_anti").write.mode("append").parquet(path)


def dashboard_contents(
    databases: DataFrame, counters: DataFrame, tx_log: DataFrame, query_log: DataFrame, demo_metrics: DataFrame, demo_tx: DataFrame, demo_queries: DataFrame
) -> DataFrame:
    """Per registered database its samples, transactions and slow statements, demo rows included. Each table is
    counted per database before it is joined."""
    is_demo, own = F.lit(True).alias("demo"), F.lit(False).alias("demo")
    samples = distinct_samples(counters.select("sample_id", "db_id", "capture_time")).select("db_id", "capture_time", own)
    samples = samples.unionByName(demo_metrics.select("db_id", "capture_time", is_demo)).groupBy("db_id").agg(
        F.count(F.lit(1)).alias("muestras"), F.max("capture_time").alias("ultima_muestra"), F.max("demo").alias("_d0")
    )
    operations = tx_log.select("db_id", own).unionByName(demo_tx.select("db_id", is_demo)).groupBy("db_id").agg(
        F.count(F.lit(1)).alias("operaciones"), F.max("demo").alias("_d1")
    )
    statements = query_log.select("db_id", "duration_ms", own).unionByName(demo_queries.select("db_id", "duration_ms", is_demo)).groupBy("db_id").agg(
        F.count_if(F.col("duration_ms") >= SLOW_MS).alias("lentas"), F.max("duration_ms").alias("max_ms"), F.max("demo").alias("_d2")
    )
    joined = databases.select(F.col("id").alias("db_id"))
    for counts in (samples, operations, statements):
        joined = joined.join(counts, "db_id", "left")
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("muestras", "operaciones", "lentas")}
    return joined.select(
        "db_id", F.coalesce(F.greatest("_d0", "_d1", "_d2"), F.lit(False)).alias("demo"),
        count["muestras"], "ultima_muestra", count["operaciones"], count["lentas"], "max_ms",
    )
