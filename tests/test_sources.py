"""Versioned tables, schema-merging reads, layer overwrites and raw-file round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeops.session import fresh_dir
from lakeops.sources import files, versioned


def test_versions_count_from_zero_and_unknown_versions_fail(spark):
    path = fresh_dir(spark, "test/versioned")
    v0 = versioned.write_version(spark.range(5), path)
    v1 = versioned.write_version(spark.range(3), path)
    assert (v0, v1) == (0, 1)
    assert versioned.snapshot_as_of(spark, path).count() == 3
    assert versioned.snapshot_as_of(spark, path, 0).count() == 5
    history = [(r["version"], r["operation"]) for r in versioned.snapshot_history(spark, path).collect()]
    assert history == [(1, "WRITE"), (0, "WRITE")]
    stamps = [r["timestamp"] for r in versioned.snapshot_history(spark, path).orderBy("version").collect()]
    assert stamps == sorted(stamps)
    with pytest.raises(ValueError):
        versioned.snapshot_as_of(spark, path, 7)


def test_merged_read_fills_the_missing_column(spark):
    root = fresh_dir(spark, "test/merge")
    spark.createDataFrame([(1, 10)], "record_id bigint, cantidad bigint").write.parquet(f"{root}/a")
    spark.createDataFrame([(2, 20, "X")], "record_id bigint, cantidad bigint, cupon string").write.parquet(f"{root}/b")
    out = sorted(tuple(r) for r in files.read_merged(spark, [f"{root}/a", f"{root}/b"], {"cupon": ""}).select("record_id", "cupon").collect())
    assert out == [(1, ""), (2, "X")]


def test_layer_overwrite_leaves_one_copy(spark):
    path = fresh_dir(spark, "test/layer")
    files.write_layer(spark.range(4), path)
    back = files.layer_roundtrip(spark.range(4), path, ["id"])
    assert back.count() == 4


def test_xml_documents_read_back_as_rows(spark):
    path = fresh_dir(spark, "test/xml")
    rows = spark.createDataFrame([("1", "a & b"), ("2", "c")], "id_venta string, pais string")
    files.write_xml_document(rows, path, "telemetria_flota", "venta")
    back = files.read_xml_rows(spark, path, "venta", rows.schema)
    assert sorted(tuple(r) for r in back.collect()) == [("1", "a & b"), ("2", "c")]


def test_json_lines_are_written_unchanged(spark):
    path = fresh_dir(spark, "test/jsonl")
    # Made-up web lines, one of them truncated on purpose.
    lines = spark.createDataFrame([('{"a": 1}',), ('{"a": ',)], "line string")
    files.write_json_lines(lines, path)
    assert sorted(r["value"] for r in spark.read.text(path).collect()) == ['{"a": ', '{"a": 1}']
    assert spark.read.text(path).filter(F.col("value").startswith("{")).count() == 2
