"""Versioned tables on plain Parquet: each overwrite becomes a readable version (time travel).

Layout: ``{path}/data/version=N`` holds the rows of version N and ``{path}/_history`` one row per
committed version. The data is written first and the history row last, so a reader that only opens
listed versions never sees a partial write. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.sources.files import rewrite_layer

HISTORY_SCHEMA = "version bigint, timestamp timestamp, operation string"


def _history_path(path: str) -> str:
    return f"{path}/_history"


def _data_path(path: str, version: int) -> str:
    return f"{path}/data/version={version}"


def _history_or_empty(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(_history_path(path))
    except Exception as exc:  # no version written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], HISTORY_SCHEMA)
        raise


def latest_version(spark: SparkSession, path: str) -> int | None:
    row = _history_or_empty(spark, path).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def write_version(df: DataFrame, path: str, operation: str = "WRITE") -> int:
    """Write ``df`` as the next version of the table at ``path`` and record it; returns it."""
    spark = df.sparkSession
    current = latest_version(spark, path)
    version = 0 if current is None else current + 1
    df.write.mode("overwrite").parquet(_data_path(path, version))
    stamp = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(version, stamp, operation)], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(
        _history_path(path)
    )
    return version


def snapshot_as_of(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Rows of ``version`` (latest when None). An unknown version is an error."""
    history = _history_or_empty(spark, path)
    if version is None:
        version = latest_version(spark, path)
        if version is None:
            raise ValueError(f"table at {path} has no versions")
    elif history.filter(F.col("version") == version).limit(1).count() == 0:
        raise ValueError(f"version {version} of table at {path} does not exist")
    return spark.read.parquet(_data_path(path, version))


def snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per committed version, newest first."""
    return _history_or_empty(spark, path).select("version", "timestamp", "operation").orderBy(F.desc("version"))


def rewrite_versions(spark: SparkSession, path: str, keep: Column) -> None:
    """Remove rows from every version, current and earlier: only those that ``keep`` holds for stay readable."""
    for row in _history_or_empty(spark, path).select("version").collect():
        rewrite_layer(spark, _data_path(path, row["version"]), keep)
