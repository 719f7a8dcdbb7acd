"""Transactions and deadlocks: waits, deadlock events, trailing summaries and activity heatmaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.functions import half_up
from lakeops.functions.timefns import in_window, iso_weekday, utc_hour, weekday_abbrev

TX_COLUMNS = ["id", "db_id", "session", "operacion", "inicio", "fin", "wait_time"]


def deadlock_transactions(tx_log: DataFrame) -> DataFrame:
    """Transactions that ended in a deadlock, latest end first."""
    return tx_log.filter(F.col("lock_type") == "DEADLOCK").select(*TX_COLUMNS).orderBy(F.desc("fin"), F.desc("id"))


def transaction_wait(tx_log: DataFrame) -> DataFrame:
    """Measured wait in whole milliseconds (sub-millisecond remainders dropped, never negative)."""
    micros = F.unix_micros("fin") - F.unix_micros("inicio")
    measured = F.greatest(F.lit(0), F.floor(micros / F.lit(1000))).cast("bigint")
    return tx_log.select("id", measured.alias("measured_ms"), "wait_time")


def deadlock_details(events: DataFrame, tx_log: DataFrame, limit: int | None = 50) -> DataFrame:
    """Recorded deadlocks with the victim transaction's wait time, newest first."""
    waits = tx_log.select(F.col("id").alias("tx_log_id"), "wait_time")
    out = events.join(waits, "tx_log_id", "left").select(
        "id", "db_id", "tx_log_id", "session_id", "detected_at", "resolution_action", "wait_time"
    ).orderBy(F.desc("detected_at"), F.desc("id"))
    return out.limit(limit) if limit is not None else out


def new_deadlock_events(tx_log: DataFrame, events: DataFrame) -> DataFrame:
    """Deadlock transactions not yet recorded become events (detected and resolved at their end).
    Applying the result and running again yields nothing."""
    recorded = events.select(F.col("tx_log_id").alias("id")).filter(F.col("id").isNotNull())
    return (
        tx_log.filter(F.col("lock_type") == "DEADLOCK")
        .join(recorded, "id", "left_anti")
        .select(
            F.col("id").alias("tx_log_id"),
            "db_id",
            F.col("session").alias("session_id"),
            F.col("fin").alias("detected_at"),
            F.col("fin").alias("resolved_at"),
            F.lit("ROLLBACK_VICTIM").alias("resolution_action"),
        )
    )


def deadlock_tally(tx_log: DataFrame, events_before: DataFrame) -> DataFrame:
    """Per database: deadlock transactions, those already recorded, and those to add."""
    recorded = events_before.select(F.col("tx_log_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    recorded = recorded.withColumn("_seen", F.lit(True))
    dl = tx_log.filter(F.col("lock_type") == "DEADLOCK").select("id", "db_id").join(recorded, "id", "left")
    return dl.groupBy("db_id").agg(
        F.count(F.lit(1)).alias("deadlocks"),
        F.count_if(F.col("_seen").isNotNull()).alias("already_recorded"),
        F.count_if(F.col("_seen").isNull()).alias("added"),
    )


def _mean_wait():
    return half_up(F.try_divide(F.sum(F.col("wait_time").cast("decimal(20,0)")), F.count(F.lit(1))), 0, "bigint")


def concurrency_summary(tx_log: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Operations, deadlocks, timeouts and mean wait of transactions ending in the trailing window."""
    recent = tx_log.filter(in_window("fin", as_of, dt.timedelta(hours=hours), include_start=False))
    return recent.agg(
        F.count(F.lit(1)).alias("operaciones"),
        F.count_if(F.col("lock_type") == "DEADLOCK").alias("deadlocks"),
        F.count_if(F.col("lock_type") == "TIMEOUT").alias("timeouts"),
        _mean_wait().alias("wait_promedio_ms"),
    )


def session_deadlock_tally(tx_log: DataFrame, as_of: dt.datetime, prefix: str = "sim-w", db_id: int | None = None, hours: int = 24) -> DataFrame:
    """Operations and deadlocks of sessions starting with ``prefix`` in the trailing window, per
    database (or for one database)."""
    cond = in_window("fin", as_of, dt.timedelta(hours=hours), include_start=False) & F.col("session").startswith(prefix)
    if db_id is not None:
        cond = cond & (F.col("db_id") == db_id)
    return tx_log.filter(cond).groupBy("db_id").agg(
        F.count(F.lit(1)).alias("operaciones"), F.count_if(F.col("lock_type") == "DEADLOCK").alias("deadlocks")
    )


def activity_heatmap(tx_log: DataFrame, connections: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Operations per database, UTC hour and ISO weekday over the trailing days (start included).
    Aggregated before the join so only the small result meets the connection names."""
    recent = tx_log.filter(in_window("inicio", as_of, dt.timedelta(days=days), include_start=True))
    counts = recent.groupBy(
        "db_id", utc_hour("inicio").alias("hora"), iso_weekday("inicio").alias("dia_iso")
    ).agg(F.count(F.lit(1)).alias("operaciones"))
    names = connections.select(F.col("id").alias("db_id"), "nombre")
    return counts.join(names, "db_id").select(
        "db_id", "nombre", "hora", "dia_iso", weekday_abbrev(F.col("dia_iso")).alias("dia"), "operaciones"
    )


def heatmap_pivot(heatmap: DataFrame) -> DataFrame:
    """Weekday x hour matrix of operations across databases (0 where none)."""
    pivoted = heatmap.groupBy("dia_iso").pivot("hora", list(range(24))).agg(F.sum("operaciones"))
    return pivoted.select(
        "dia_iso", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in range(24)]
    )


def recent_rows(df: DataFrame, ts: str, n: int, columns: list[str]) -> DataFrame:
    """The n newest rows by (ts, id), newest first."""
    return df.orderBy(F.desc(ts), F.desc("id")).limit(n).select(*columns)


def session_lock_counts(monitor_log: DataFrame) -> DataFrame:
    """Per database and activity poll: sessions, those idle in transaction (in any case, aborted ones
    too) and locks. Rows without a database are background processes and locks on shared objects."""
    session = F.col("kind") == "SESSION"
    return monitor_log.filter(F.col("kind").isin("SESSION", "LOCK")).groupBy("db_id", F.col("noted_at").alias("poll_time")).agg(
        F.count_if(session).alias("sessions"),
        F.count_if(session & F.col("state").ilike("idle in transaction%")).alias("idle_in_transaction"),
        F.count_if(~session).alias("locks"),
    )
