"""Backup history: catalog, recovery-point gaps, lineage of partial backups, restore chains,
service-level status, retention and change tracking.

Within a database, backups are ordered by (created_at, id). Purged backups are out of every chain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions.timefns import in_window, seconds_between, ts_lit
from lakeops.operators.ordering import carried_forward, day_bucket, last_non_null

def _unpurged() -> Column:
    return ~F.col("purged").eqNullSafe(True)


def _has_local() -> Column:
    return F.col("local_path").isNotNull()


def _has_remote() -> Column:
    return F.col("remote_url").isNotNull() & (F.col("remote_url") != "")


def _usable_full() -> Column:
    return (F.col("kind") == "FULL") & _unpurged() & _has_local()


def table_names(included) -> Column:
    """Table names of a comma list, trimmed, as an array (empty entries kept for filtering)."""
    return F.transform(F.split(F.coalesce(included, F.lit("")), ","), lambda t: F.trim(t))


def backup_catalog(history: DataFrame) -> DataFrame:
    """Unpurged backups with an uploaded flag and empty notes for null."""
    return history.filter(_unpurged()).select(
        "id", "db_id", "kind", "size_mb", "created_at", _has_remote().alias("subido_nube"), F.coalesce("notes", F.lit("")).alias("notes")
    )


def backup_rpo_gap(history: DataFrame, target_sec: float = 900) -> DataFrame:
    """Seconds since the latest usable FULL strictly earlier in order (floored at 0, null when
    none) for every unpurged backup, and whether it meets the target."""
    marked = history.select("id", "db_id", "kind", "created_at", "purged", F.when(_usable_full(), F.col("created_at")).alias("_full_here"))
    staged = last_non_null(marked, ["db_id"], ["created_at", "id"], "_full_here", "_full_ts", False, day_bucket("created_at"))
    gap = F.when(F.col("_full_ts").isNotNull(), F.greatest(F.lit(0.0), seconds_between(F.col("_full_ts"), F.col("created_at"))))
    return staged.filter(_unpurged()).select(
        "id",
        "db_id",
        "kind",
        gap.alias("rpo_gap_sec"),
        (gap.isNull() | (gap <= target_sec)).alias("sla_met"),
        "created_at",
    )


def backup_lineage(history: DataFrame) -> DataFrame:
    """Parent and base FULL of every kept backup. A DIFF depends on the latest earlier usable
    FULL; an INC on the previous unpurged backup with a local file. Following parents always ends
    at the latest earlier usable FULL, which is therefore the base; partials without one are
    dropped. Purged backups are excluded."""
    kept = history.filter(_unpurged()).select(
        "*", F.when(_usable_full(), F.col("id")).alias("_full_here"), F.when(_has_local(), F.col("id")).alias("_local_here")
    )
    days = day_bucket("created_at")
    staged = carried_forward(kept, ["db_id"], ["created_at", "id"], {"_full_here": "_full", "_local_here": "_prev"}, False, days)
    depends = F.when(F.col("kind") == "DIFF", F.col("_full")).when(F.col("kind") == "INC", F.col("_prev"))
    base = F.when(F.col("kind") != "FULL", F.col("_full"))
    return staged.filter((F.col("kind") == "FULL") | F.col("_full").isNotNull()).select(
        "id", "db_id", "kind", depends.cast("bigint").alias("depends_on_id"), base.cast("bigint").alias("parent_full_id"),
        "created_at", "local_path", "remote_url", "notes", "included_tables",
    )


def restore_chain(history: DataFrame) -> DataFrame:
    """Per database, its latest restorable FULL (largest id, unpurged, with a local file or a
    non-empty remote URL) and every backup descending from it, in restore order. Members with no
    artifact or with SKIP in the notes are dropped; the anchor stays."""
    lineage = backup_lineage(history)
    restorable = history.filter((F.col("kind") == "FULL") & _unpurged() & (_has_local() | _has_remote()))
    anchors = restorable.groupBy("db_id").agg(F.max("id").alias("anchor_id"))
    # Every partial's parents lead to its base FULL, so the descendants of a FULL are exactly the
    # backups whose base is that FULL: one equi-join instead of a recursive walk.
    members = lineage.join(anchors, "db_id").filter(
        (F.col("id") == F.col("anchor_id")) | (F.col("parent_full_id") == F.col("anchor_id"))
    )
    has_artifact = _has_local() | _has_remote()
    skipped = F.coalesce(F.lower(F.col("notes")).contains("skip"), F.lit(False))
    kept = members.filter((F.col("id") == F.col("anchor_id")) | (has_artifact & ~skipped))
    step = F.row_number().over(Window.partitionBy("db_id").orderBy("created_at", "id")).cast("int")
    return kept.select("db_id", "anchor_id", step.alias("step"), "id", "kind", "included_tables", "created_at")


def chain_copies(chain: DataFrame) -> DataFrame:
    """The table copies that the chain members hold: one row per database, backup and table."""
    named = chain.select("db_id", F.col("id").alias("source_id"), "created_at", F.explode(table_names(F.col("included_tables"))).alias("table_name"))
    return named.filter(F.col("table_name") != "").groupBy("db_id", "source_id", "table_name").agg(F.max("created_at").alias("copied_at"))


def restore_tables(chain: DataFrame) -> DataFrame:
    """Which chain member restores each table: the one with the highest step that includes it."""
    names = F.explode(table_names(F.col("included_tables")))
    tables = chain.select("db_id", "step", "id", "kind", names.alias("table_name")).filter(F.col("table_name") != "")
    best = tables.groupBy("db_id", "table_name").agg(F.max(F.struct("step", "id", "kind")).alias("_b"))
    return best.select("db_id", "table_name", F.col("_b.id").alias("source_id"), F.col("_b.kind").alias("source_kind"))


def backup_sla_status(history: DataFrame, as_of: dt.datetime, rpo_sec: int = 900, rto_sec: int = 2700, days: int = 30) -> DataFrame:
    """Per database: age of the latest usable FULL of the last ``days`` against the RPO target,
    and the observed restore time of the latest unpurged FULL (by id) against the RTO target."""
    rpo_candidate = _usable_full() & in_window("created_at", as_of, dt.timedelta(days=days), include_start=True)
    rto_candidate = (F.col("kind") == "FULL") & _unpurged()
    per_db = history.groupBy("db_id").agg(
        F.max(F.when(rpo_candidate, F.col("created_at"))).alias("_last_full"),
        F.max(F.when(rto_candidate, F.struct("id", "rto_observed_sec"))).alias("_rto"),
    )
    age = seconds_between(F.col("_last_full"), ts_lit(as_of))
    rto = F.col("_rto.rto_observed_sec")
    return per_db.select(
        "db_id",
        age.alias("rpo_age_sec"),
        F.coalesce(age <= rpo_sec, F.lit(False)).alias("rpo_met"),
        rto.alias("rto_observed_sec"),
        (rto <= rto_sec).alias("rto_met"),
        F.lit(rpo_sec).alias("target_rpo_sec"),
        F.lit(rto_sec).alias("target_rto_sec"),
    )


def cloud_backup_exists(history: DataFrame) -> DataFrame:
    """Whether each database has an unpurged backup stored off-site (never null)."""
    off_site = _unpurged() & (F.col("cloud_object_key").isNotNull() | _has_remote())
    return history.groupBy("db_id").agg(F.coalesce(F.bool_or(off_site), F.lit(False)).alias("has_cloud"))


def retention_purge(history: DataFrame, as_of: dt.datetime, default_days: int = 365) -> DataFrame:
    """Flag local backups whose retention expired (no file is deleted). Idempotent."""
    expiry = F.coalesce(F.col("retention_until"), F.col("created_at") + F.make_interval(days=F.lit(default_days)))
    newly = (F.col("purged") == F.lit(False)) & _has_local() & (expiry < ts_lit(as_of))
    newly = F.coalesce(newly, F.lit(False))
    return history.select("id", (F.col("purged") | newly).alias("purged_after"), newly.alias("newly_purged"))


def backup_clears(history: DataFrame) -> DataFrame:
    """Per (database, table): the latest time a backup cleared each change flag. FULL clears both
    flags, DIFF only ``since_full``, INC only ``since_any``."""
    names = F.explode(table_names(F.col("included_tables")))
    rows = history.filter(_unpurged()).select("db_id", "kind", "created_at", names.alias("table_name")).filter(
        F.col("table_name") != ""
    )
    return rows.groupBy("db_id", "table_name").agg(
        F.max(F.when(F.col("kind").isin("FULL", "DIFF"), F.col("created_at"))).alias("_clear_full"),
        F.max(F.when(F.col("kind").isin("FULL", "INC"), F.col("created_at"))).alias("_clear_any"),
    )


def dirty_tables(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Per changed (database, table): whether the last change is later than the last backup that
    clears each flag. ``changes`` has db_id, table_name and ts."""
    last = changes.groupBy("db_id", "table_name").agg(F.max("ts").alias("touched_at"))
    j = last.join(backup_clears(history), ["db_id", "table_name"], "left")
    return j.select(
        "db_id",
        "table_name",
        (F.col("_clear_full").isNull() | (F.col("touched_at") > F.col("_clear_full"))).alias("touched_since_full"),
        (F.col("_clear_any").isNull() | (F.col("touched_at") > F.col("_clear_any"))).alias("touched_since_any"),
        "touched_at",
    )


def partial_backup_plan(dirty: DataFrame, databases: DataFrame, kind: str) -> DataFrame:
    """Per database, the tables a DIFF (touched since FULL) or INC (touched since any) backup must
    copy, sorted and comma-joined; databases with nothing dirty get an empty entry. The list per
    database is bounded by its number of tables."""
    flag = "touched_since_full" if kind == "DIFF" else "touched_since_any"
    picked = dirty.filter(F.col(flag)).groupBy("db_id").agg(F.array_sort(F.collect_set("table_name")).alias("_t"))
    tables = F.coalesce(F.col("_t"), F.array().cast("array<string>"))
    return databases.select("db_id").distinct().join(picked, "db_id", "left").select(
        "db_id", F.lit(kind).alias("kind"), F.array_join(tables, ",").alias("tablas"), F.size(tables).cast("int").alias("n_tablas")
    )
