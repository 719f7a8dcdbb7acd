"""Order-dependent building blocks agree with plain single-window forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeops.operators import ordering


def test_last_non_null_matches_a_plain_window_across_days(spark):
    t0 = dt.datetime(2026, 1, 1)
    data = [(k if i % 3 else 0, t0 + dt.timedelta(hours=7 * i), i, (i if i % 4 == 0 else None)) for i in range(600) for k in [i % 5]]
    df = spark.createDataFrame(data, "k bigint, ts timestamp, id bigint, v bigint")
    for inclusive in (False, True):
        got = ordering.last_non_null(df, ["k"], ["ts", "id"], "v", "out", inclusive, ordering.day_bucket("ts"))
        end = Window.currentRow if inclusive else -1
        w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, end)
        want = df.withColumn("out", F.last("v", ignorenulls=True).over(w))
        assert sorted(got.select("id", "out").collect()) == sorted(want.select("id", "out").collect())


def test_latest_per_key_picks_the_largest_order(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 9, "b"), (2, 1, "c"), (1, 9, "a")], "k bigint, o bigint, v string")
    got = sorted(tuple(r) for r in ordering.latest_per_key(df, ["k"], ["o", "v"]).collect())
    assert got == [(1, 9, "b"), (2, 1, "c")]
    smallest = sorted(tuple(r) for r in ordering.latest_per_key(df, ["k"], ["o", "v"], smallest=True).collect())
    assert smallest == [(1, 5, "a"), (2, 1, "c")]


def test_descending_running_total_shares_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([40, 20, 20, 20, 7, 7, 1])], "id bigint, v bigint")
    got = dict(ordering.descending_running_total(df, "v", "acc", buckets=3).select("id", "acc").collect())
    assert got == {0: 40, 1: 100, 2: 100, 3: 100, 4: 114, 5: 114, 6: 115}


def test_a_frequent_value_spreads_over_tasks(spark):
    df = spark.range(6000).select((F.col("id") % 3 == 2).cast("int").alias("k"), F.col("id").alias("v"))
    out = ordering.dense_row_index(df, ["k", "v"]).withColumn("task", F.spark_partition_id())
    assert [r.v for r in out.orderBy("rn").collect()] == sorted(range(6000), key=lambda v: (v % 3 // 2, v))
    assert out.where("k = 0").select("task").distinct().count() > 1
