"""Relational databases through JDBC: partitioned reads and appends, as the monitoring workers
read counters and write metric rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read a table; with a numeric ``partition_column`` and its bounds the read is split into
    ``partitions`` parallel range queries instead of one."""
    props = dict(properties or {})
    if partition_column is not None and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows to a table in batched inserts, one connection per task."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)
