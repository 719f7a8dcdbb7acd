"""Order-dependent building blocks that scale: latest row per key, global running totals and
gap-free numbering without funnelling all rows through one partition.

Numbering deals rows out by ranges of their whole order. Running totals use *value buckets*:
approximate quantiles of the sort value split the rows into ranges; each range is processed in its
own window partition and a small table of per-bucket totals (at most ``buckets`` rows) supplies the
offsets. Equal sort values always fall into one bucket, so ties stay together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.session import cut_lineage

DEFAULT_BUCKETS = 64


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], smallest: bool = False) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` tuple.

    An aggregation of ``struct(order..., row)`` rather than a window: partial aggregation collapses
    each key map-side, so a key holding a large share of the rows costs no more than any other.
    Order columns must be non-null for a total order (null sorts first in a struct).
    """
    names = df.columns
    key_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))], F.struct(*names).alias("_row"))
    agg = (F.min if smallest else F.max)(key_struct).alias("_best")
    return df.groupBy(*keys).agg(agg).select(*[F.col(f"_best._row.{n}").alias(n) for n in names])


def nulls_last_keys(cols: Sequence[str]) -> list[Column]:
    """Struct fields ordering ``cols`` ascending with nulls last."""
    out = []
    for c in cols:
        out.append(F.col(c).isNull())
        out.append(F.col(c))
    return out


def _bucket_bounds(df: DataFrame, value: str, buckets: int) -> DataFrame:
    """One row holding ``bounds``: ascending approximate quantiles of ``value``."""
    probs = [i / buckets for i in range(1, buckets)]
    return df.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10_000).alias("bounds"))


def _with_bucket(df: DataFrame, value: str, buckets: int) -> DataFrame:
    # As many tasks as the session shuffles into, so that they grow with the data it is set up for.
    buckets = max(buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = _bucket_bounds(df, value, buckets)
    v = F.col(value).cast("double")
    # Bucket = number of bounds strictly below the value: monotone in the value, equal values share.
    bucket = F.size(F.filter(F.col("bounds"), lambda b: b < v))
    return df.crossJoin(F.broadcast(bounds)).withColumn("_bucket", bucket).drop("bounds")


def dense_row_index(df: DataFrame, order: Sequence[str | Column], out: str = "rn") -> DataFrame:
    """Number rows 1..n without gaps in ``order``.

    Rows are dealt out by ranges of the whole order, so a frequent first value spreads over many
    tasks, and sorted within each range. A row's number is its place in its range plus the rows of all
    earlier ranges, one small row each. The arranged rows are kept in the shared work folder, since a
    repeated task could cut the ranges differently.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arranged = df.repartitionByRange(ranges, *_cols(order)).sortWithinPartitions(*_cols(order))
    # The id holds the partition in its upper bits and the place within it in the lower 33.
    placed = cut_lineage(arranged.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = placed.withColumn("_range", part).join(F.broadcast(offsets), "_range")
    return numbered.withColumn(out, F.col("_before") + place + 1).drop("_range", "_before", "_at")


def descending_running_total(df: DataFrame, value: str, out: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For each row, the sum of ``value`` over all rows whose value is >= its own (a RANGE frame
    over descending values: equal values share one running total).

    Equal values are first collapsed to one row each, bucketed by value range, summed per bucket
    with offsets from the buckets of larger values, and joined back.
    """
    distinct_vals = df.groupBy(value).agg(F.sum(value).alias("_s"))
    staged = _with_bucket(distinct_vals, value, buckets)
    per_bucket = staged.groupBy("_bucket").agg(F.sum("_s").alias("_bs"))
    offsets = per_bucket.select(
        "_bucket",
        F.sum("_bs").over(Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)).alias("_off"),
    )
    w = Window.partitionBy("_bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (
        staged.withColumn("_local", F.sum("_s").over(w))
        .join(F.broadcast(offsets), "_bucket")
        .select(value, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).alias(out))
    )
    return df.join(running, value, "left")


def top_k(df: DataFrame, k: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (a bounded top-k: each task keeps k rows)."""
    return df.orderBy(*_cols(order)).limit(k)


def rank_rows(df: DataFrame, order: Sequence[str | Column], out: str = "rango") -> DataFrame:
    """1-based rank of a small, already limited result."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def day_bucket(ts: str) -> Column:
    """Day number of a timestamp (UTC), used to split long per-key histories into slices."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))


def last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    inclusive: bool,
    bucket: Column,
) -> DataFrame:
    """``carried_forward`` for one value."""
    return carried_forward(df, keys, order, {value: out}, inclusive, bucket)


def carried_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, str],
    inclusive: bool,
    bucket: Column,
) -> DataFrame:
    """Per key, the last non-null value in ``order`` before each row (``inclusive``: up to and
    including it) without sending all rows of a key to one task. ``values`` maps each column to the
    name of its result; all are carried in one pass.

    Rows are sliced by (key, ``bucket``), a monotone function of the order such as the day. Each
    slice carries forward within itself; the last non-null value of every slice (one row per
    slice, combined map-side) is carried across slices by a window over the small slice table and
    fills in where a slice has no earlier value of its own. A key holding a large share of the rows
    is thereby spread over as many tasks as it has slices. Order columns must be non-null.
    """
    keys, order = list(keys), list(order)
    staged = df.withColumn("_slice", bucket)
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    names = list(enumerate(values))
    within = staged.withColumns({f"_within{i}": F.last(v, ignorenulls=True).over(w) for i, v in names})
    last_in_slice = [
        F.max(F.when(F.col(v).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(v).alias("_v")))).alias(f"_m{i}") for i, v in names
    ]
    slice_last = staged.groupBy(*keys, "_slice").agg(*last_in_slice)
    across = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slice_last.select(*keys, "_slice", *[F.last(f"_m{i}._v", ignorenulls=True).over(across).alias(f"_carried{i}") for i, _ in names])
    return (
        within.join(carried, [*keys, "_slice"], "left")
        .withColumns({out: F.coalesce(F.col(f"_within{i}"), F.col(f"_carried{i}")) for i, out in enumerate(values.values())})
        .drop("_slice", *[f"{c}{i}" for i, _ in names for c in ("_within", "_carried")])
    )


def latest_n_oldest_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, out: str = "pos") -> DataFrame:
    """Per key the ``n`` rows latest in ``order``, numbered 1.. from the oldest of them. The
    per-key limit is applied before the shuffle as well as after it."""
    keys, order = list(keys), list(order)
    newest = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    kept = df.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= n).drop("_rn")
    oldest = Window.partitionBy(*keys).orderBy(*order)
    return kept.withColumn(out, F.row_number().over(oldest).cast("int"))
