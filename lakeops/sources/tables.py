"""Input tables: one Parquet dataset per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeops.session import use_utc

SALES_FEEDS = ("pos_feed", "web_feed", "fleet_feed")
FLEET_TABLES = (
    "db_connections",
    "health_counters",
    "query_log",
    "query_fixes",
    "tx_log",
    "deadlock_events",
    "backup_history",
    "lag_samples",
    "alert_log",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet``. Projections and filters applied later reach the scan."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
