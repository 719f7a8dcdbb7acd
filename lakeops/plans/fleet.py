"""Database-fleet jobs: health collection and views over the fleet tables.

``as_of`` replaces the wall clock so that trailing windows are reproducible; by default it is the
end of the loaded operations period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators import health
from lakeops.session import fresh_dir
from lakeops.sources.tables import read_table

AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _graded(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.graded_samples(read_table(spark, data_dir, "health_counters"))


def health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.health_metrics(read_table(spark, data_dir, "health_counters"))


def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = health.distinct_samples(read_table(spark, data_dir, "health_counters"))
    return health.counter_delta(samples)


def health_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.health_grade(read_table(spark, data_dir, "health_counters"))


def collect_health_into(spark: SparkSession, data_dir: str, metrics_table: str) -> DataFrame:
    """Append graded rows for samples not yet in ``metrics_table`` (redelivered or already
    processed samples add nothing) and return the table."""
    graded = _graded(spark, data_dir)
    try:
        existing = spark.read.parquet(metrics_table)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        existing = None
    new_rows = graded if existing is None else graded.join(existing.select("sample_id"), "sample_id", "left_anti")
    new_rows.write.mode("append").parquet(metrics_table)
    return spark.read.parquet(metrics_table)


def health_collection_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect_health_into(spark, data_dir, fresh_dir(spark, "fleet/db_metrics"))


def latest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.latest_health(_graded(spark, data_dir), read_table(spark, data_dir, "db_connections"))


def performance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.performance_series(_graded(spark, data_dir), read_table(spark, data_dir, "db_connections"))


def availability_by_db(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return health.availability_by_db(_graded(spark, data_dir), read_table(spark, data_dir, "db_connections"), as_of)


def availability_global(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return health.availability_global(availability_by_db(spark, data_dir, as_of))


def health_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = health.latest_graded(_graded(spark, data_dir))
    conns = read_table(spark, data_dir, "db_connections").select(F.col("id").alias("db_id"), "nombre")
    return health.health_gauges(latest.join(conns, "db_id"))


def metric_history(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    return health.metric_history(_graded(spark, data_dir), n)


def disk_growth_forecast(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, horizon_days: int = 90) -> DataFrame:
    return health.disk_growth_forecast(read_table(spark, data_dir, "health_counters"), read_table(spark, data_dir, "db_connections"), as_of, horizon_days)


def connection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.connection_status(
        read_table(spark, data_dir, "db_connections"), read_table(spark, data_dir, "health_counters")
    )


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.active_targets(read_table(spark, data_dir, "db_connections"))


SECRET_KEY_CONF = "spark.lakeops.secretKeyHex"


def decrypt_connection_secret(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Decoded connection passwords. The 32-byte key comes from the caller, or as hex from the
    session setting ``spark.lakeops.secretKeyHex``; without a key encrypted secrets stay null."""
    if key is None:
        configured = spark.conf.get(SECRET_KEY_CONF, None)
        key = bytes.fromhex(configured) if configured else None
    return health.decrypt_secrets(read_table(spark, data_dir, "db_connections"), key)
