"""Table maintenance as set operations: inserts of absent keys, upserts, patches, cascading
deletes, snapshot differences and replays, row counts and constraint audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.operators.ordering import latest_per_key, nulls_last_keys


def insert_if_absent(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target plus one source row for each key that is absent from the target (ON CONFLICT DO
    NOTHING): the smallest, if different rows share a new key. ``added`` marks rows that came from
    the source. Idempotent."""
    key = list(key)
    single = latest_per_key(source, key, nulls_last_keys([c for c in source.columns if c not in key]), smallest=True)
    fresh = single.join(target.select(*key), key, "left_anti")
    return target.withColumn("added", F.lit(False)).unionByName(fresh.withColumn("added", F.lit(True)))


def latest_row_per_key(df: DataFrame, key: Sequence[str], ts: str) -> DataFrame:
    """Per key the row with the largest ``ts`` (non-null); ties go to the row smallest in the
    remaining columns (ascending, nulls last). One aggregation, combined map-side."""
    rest = [c for c in df.columns if c not in set(key) | {ts}]
    newest_first = -F.unix_micros(F.col(ts)) if dict(df.dtypes)[ts].startswith("timestamp") else -F.col(ts)
    return latest_per_key(df, key, [newest_first] + nulls_last_keys(rest), smallest=True)


def upsert_by_key(target: DataFrame, source: DataFrame, key: Sequence[str], ts: str, created: str) -> DataFrame:
    """Merge ``source`` into ``target``: new keys are inserted, matched keys take the source
    attributes and time while keeping the target's first-load time in ``created``; ``op`` says
    what happened (insert, update, keep)."""
    key = list(key)
    attrs = [c for c in source.columns if c not in key]
    t = target.select(*key, *[F.col(c).alias(f"t_{c}") for c in target.columns if c not in key])
    s = source.select(*key, *[F.col(c).alias(f"s_{c}") for c in attrs], F.lit(True).alias("_in_s"))
    t = t.withColumn("_in_t", F.lit(True))
    joined = t.join(s, key, "full_outer")
    in_s = F.col("_in_s").isNotNull()
    in_t = F.col("_in_t").isNotNull()
    op = F.when(in_s & in_t, "update").when(in_s, "insert").otherwise("keep")
    cols = [F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in attrs]
    first = F.when(in_t, F.col(f"t_{created}")).otherwise(F.col(f"s_{ts}")).alias(created)
    return joined.select(*key, op.alias("op"), *cols, first)


def patch_rows(target: DataFrame, patches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply patches by key; a null patch field keeps the old value. Columns of ``patches`` other
    than the key must exist in ``target``."""
    key = list(key)
    fields = [c for c in patches.columns if c not in key]
    p = patches.select(*key, *[F.col(c).alias(f"_p_{c}") for c in fields])
    joined = target.join(p, key, "left")
    out: list[Column] = []
    for c in target.columns:
        if c in fields:
            out.append(F.coalesce(F.col(f"_p_{c}"), F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def snapshot_diff(base: DataFrame, current: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys inserted, deleted or changed (any column differs, nulls equal) between two snapshots."""
    key = list(key)
    others = [c for c in current.columns if c not in key]
    b = base.select(*key, *[F.col(c).alias(f"b_{c}") for c in others], F.lit(True).alias("_b"))
    c = current.select(*key, *[F.col(x).alias(f"c_{x}") for x in others], F.lit(True).alias("_c"))
    j = b.join(c, key, "full_outer")
    same = F.lit(True)
    for x in others:
        same = same & F.col(f"b_{x}").eqNullSafe(F.col(f"c_{x}"))
    change = (
        F.when(F.col("_b").isNull(), "inserted").when(F.col("_c").isNull(), "deleted").when(~same, "changed")
    )
    return j.select(*key, change.alias("change")).filter(F.col("change").isNotNull())


def replay_changes(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Rebuild a table from ordered change layers. Each layer has the table's columns plus
    ``_seq`` (order within the layer) and ``_deleted``; later layers win, and within a layer a
    larger ``_seq`` wins. The latest change per key is kept and deletions are dropped."""
    key = list(key)
    staged = None
    for level, layer in enumerate(layers):
        tagged = layer.withColumn("_level", F.lit(level))
        staged = tagged if staged is None else staged.unionByName(tagged)
    latest = latest_per_key(staged, key, ["_level", "_seq"])
    return latest.filter(~F.col("_deleted")).drop("_level", "_seq", "_deleted")


def as_layer(df: DataFrame, deleted: bool = False, seq: int | Column = 0) -> DataFrame:
    return df.withColumn("_seq", seq if isinstance(seq, Column) else F.lit(seq)).withColumn("_deleted", F.lit(deleted))


def multiset_equal(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with ``equal`` true when both DataFrames hold the same rows, repeats counted."""
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cond = [ca[c].eqNullSafe(cb[c]) for c in cols]
    j = ca.join(cb, cond, "full_outer")
    return j.agg(F.coalesce(F.bool_and(F.col("_na").eqNullSafe(F.col("_nb"))), F.lit(True)).alias("equal"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (tabla, filas) row per table, repeated rows included."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
        out = row if out is None else out.unionByName(row)
    return out


def cascade_delete(tables: dict[str, DataFrame], chosen: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the chosen connections (``chosen`` has ``id``) with their samples, statements,
    transactions and the fixes of removed statements; null the database references held by alerts
    and deadlock events and the transaction references of events whose transaction went. Returns
    the new tables and a report of rows before, after and nulled per table."""
    ids = chosen.select(F.col("id").alias("_gone")).distinct()
    new: dict[str, DataFrame] = {}
    nulled: dict[str, DataFrame] = {}
    new["db_connections"] = tables["db_connections"].join(ids, F.col("id") == F.col("_gone"), "left_anti")
    for name in ("health_counters", "query_log", "tx_log"):
        new[name] = tables[name].join(ids, F.col("db_id") == F.col("_gone"), "left_anti")
    removed_q = tables["query_log"].join(ids, F.col("db_id") == F.col("_gone"), "left_semi").select(F.col("id").alias("_q"))
    new["query_fixes"] = tables["query_fixes"].join(removed_q, F.col("query_log_id") == F.col("_q"), "left_anti")
    removed_tx = tables["tx_log"].join(ids, F.col("db_id") == F.col("_gone"), "left_semi").select(F.col("id").alias("_tx"))
    al = tables["alert_log"].join(ids, F.col("db_id") == F.col("_gone"), "left")
    new["alert_log"] = al.withColumn("db_id", F.when(F.col("_gone").isNull(), F.col("db_id"))).drop("_gone")
    nulled["alert_log"] = al.filter(F.col("_gone").isNotNull())
    de = (
        tables["deadlock_events"]
        .join(ids, F.col("db_id") == F.col("_gone"), "left")
        .join(removed_tx, F.col("tx_log_id") == F.col("_tx"), "left")
    )
    hit = F.col("_gone").isNotNull() | F.col("_tx").isNotNull()
    new["deadlock_events"] = de.select(
        *[
            F.when(F.col("_gone").isNull(), F.col("db_id")).alias("db_id") if c == "db_id"
            else F.when(F.col("_tx").isNull(), F.col("tx_log_id")).alias("tx_log_id") if c == "tx_log_id"
            else F.col(c)
            for c in tables["deadlock_events"].columns
        ]
    )
    nulled["deadlock_events"] = de.filter(hit)
    report = None
    for name, before in tables.items():
        after = new.get(name, before)
        n_null = nulled[name].agg(F.count(F.lit(1)).alias("anuladas")) if name in nulled else before.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("anuladas"))
        row = (
            before.agg(F.count(F.lit(1)).alias("filas_antes"))
            .crossJoin(after.agg(F.count(F.lit(1)).alias("filas_despues")))
            .crossJoin(n_null)
            .select(F.lit(name).alias("tabla"), "filas_antes", "filas_despues", "anuladas")
        )
        report = row if report is None else report.unionByName(row)
    return new, report


def registry_lookup(df: DataFrame, where=None, order: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """An ordered list or key lookup of a registry table (connections, thresholds, rules,
    students, months, products): optional filter, columns in ``exclude`` (such as secrets)
    removed, sorted by ``order``."""
    out = df.filter(where) if where is not None else df
    out = out.drop(*exclude) if exclude else out
    return out.orderBy(*order) if order else out
