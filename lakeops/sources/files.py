"""Layer tables and file exports: Parquet layers, headed CSV, JSON lines and XML documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exactly: padding is not trimmed, null is an unquoted empty field and
# the empty string a quoted "" (read back as the empty string), so the two stay distinguishable.
_CSV_COMMON = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# A quoted "" is read as this marker (an unquoted empty field is null) and then turned into "".
_EMPTY_MARK = "\u0000empty\u0000"
_CSV_WRITE = {**_CSV_COMMON, "emptyValue": '""', "quoteAll": "false"}
_CSV_READ = {**_CSV_COMMON, "emptyValue": _EMPTY_MARK, "multiLine": "true"}


def _for_partitioned_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output folder before a partitioned write, so each folder is written by
    few tasks instead of every task writing a small file into every folder. The rebalance hint
    lets adaptive execution split a folder that holds a large share of the rows."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a layer table (Parquet). Writing twice leaves one copy."""
    writer = _for_partitioned_write(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def rewrite_layer(spark: SparkSession, path: str, keep: Column) -> None:
    """Overwrite a layer table with those of its rows that ``keep`` holds for. They are written beside the
    table first, at ``<path>_kept``, so a stop while the table is replaced loses nothing; that copy is emptied
    at the end."""
    staged = f"{path}_kept"
    write_layer(spark.read.parquet(path).filter(keep), staged)
    kept = spark.read.parquet(staged)
    write_layer(kept, path)
    write_layer(spark.createDataFrame([], kept.schema), staged)


def read_layer(spark: SparkSession, path: str, columns: Sequence[str] = ()) -> DataFrame:
    """Scan a layer table, whole or projected (only the projected columns are read)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def layer_roundtrip(df: DataFrame, path: str, columns: Sequence[str] = ()) -> DataFrame:
    write_layer(df, path)
    return read_layer(df.sparkSession, path, columns)


def write_csv_exact(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = _for_partitioned_write(df, partition_by).write.mode("overwrite").options(**_CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv_exact`` with a fixed schema (no inference)."""
    df = spark.read.options(**_CSV_READ).schema(schema).csv(path)
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Bronze-style read: header and inferred types."""
    return spark.read.options(header="true", inferSchema="true").csv(path)


def export_bi_csv(df: DataFrame, path: str) -> None:
    """Write a (small) mart as one headed CSV file; float columns become DECIMAL(18,2) so no value
    is written in scientific notation. One file needs one task: use for marts, not fact tables."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.col(field.name).cast("decimal(18,2)").alias(field.name))
        else:
            cols.append(F.col(field.name))
    df.select(*cols).coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV back as text columns."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def write_json_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write raw JSON lines unchanged, one per line."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_xml_document(rows: DataFrame, path: str, root_tag: str, row_tag: str) -> None:
    """Write rows as XML documents: each output file is one document whose root holds one
    ``row_tag`` element per row."""
    rows.write.mode("overwrite").option("rootTag", root_tag).option("rowTag", row_tag).format("xml").save(path)


def read_xml_rows(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format("xml").option("rowTag", row_tag)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_merged(spark: SparkSession, paths: Sequence[str], defaults: dict[str, object]) -> DataFrame:
    """Read Parquet batches whose later batches carry extra columns; rows of batches that lacked a
    column get its default."""
    batches = [spark.read.parquet(path) for path in paths]
    merged = None
    for batch in batches:
        missing = {c: F.lit(v) for c, v in defaults.items() if c not in batch.columns}
        batch = batch.withColumns(missing) if missing else batch
        merged = batch if merged is None else merged.unionByName(batch, allowMissingColumns=True)
    return merged
