"""Incidents of the database fleet: critical events that follow each other closely, and the alerts they raised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions.timefns import MICROS_PER_HOUR
from lakeops.operators.health import graded_samples
from lakeops.operators.ordering import day_bucket, last_non_null
from lakeops.operators.replication import lag_grade_of
from lakeops.operators.workload import speed_class

KINDS = ("muestras", "deadlocks", "sentencias", "retrasos")
GAP_MICROS = MICROS_PER_HOUR


def _later(time: str) -> Column:
    """The last moment that still belongs to an incident whose latest event was at ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + GAP_MICROS)


def critical_events(counters: DataFrame, tx_log: DataFrame, query_log: DataFrame, lag_samples: DataFrame) -> DataFrame:
    """Critical samples, deadlocks, critical statements and critical replication polls as (db_id, at, kind)."""
    sources = {
        "muestras": graded_samples(counters).filter("grade = 'CRITICAL'").select("db_id", F.col("capture_time").alias("at")),
        "deadlocks": tx_log.filter("lock_type = 'DEADLOCK'").select("db_id", F.col("fin").alias("at")),
        "sentencias": query_log.filter(speed_class("duration_ms") == "CRITICAL").select("db_id", F.col("created_at").alias("at")),
        "retrasos": lag_samples.filter(lag_grade_of(F.col("lag_seconds")) == "CRITICAL").select(F.col("primary_id").alias("db_id"), F.col("captured_at").alias("at")),
    }
    events = [rows.withColumn("kind", F.lit(kind)) for kind, rows in sources.items()]
    out = events[0]
    for rows in events[1:]:
        out = out.unionByName(rows)
    return out.filter("db_id is not null and at is not null")


def incidents(events: DataFrame) -> DataFrame:
    """Events of a database at most an hour after the one before, grouped. All events of one clock hour belong
    together anyway, so they are counted per hour first; grouping then handles one small row an hour, however
    many events a database has."""
    hour = F.floor(F.unix_micros("at") / MICROS_PER_HOUR)
    hourly = events.groupBy("db_id", hour.alias("_hour")).agg(
        F.min("at").alias("inicio"), F.max("at").alias("fin"), *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS]
    )
    in_order = Window.partitionBy("db_id").orderBy("_hour")
    opens = F.coalesce(F.col("inicio") > F.lag(_later("fin")).over(in_order), F.lit(True))
    numbered = hourly.withColumn("_opens", opens).withColumn("_incident", F.count_if("_opens").over(in_order))
    return numbered.groupBy("db_id", "_incident").agg(
        F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), *[F.sum(k).alias(k) for k in KINDS]
    ).drop("_incident")


def fleet_incident_report(events: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Incidents with the alerts of their database raised from their start until an hour after their end. Each
    alert looks at the latest incident before it only, so alerts and incidents are never paired."""
    found = incidents(events)
    started = found.select("db_id", F.col("inicio").alias("at"), F.lit(0).alias("_turn"), F.struct("inicio", "fin").alias("_started"))
    raised = alert_log.filter("db_id is not null and triggered_at is not null").select("db_id", F.col("triggered_at").alias("at"), F.lit(1).alias("_turn"))
    timeline = started.unionByName(raised, allowMissingColumns=True)
    placed = last_non_null(timeline, ["db_id"], ["at", "_turn"], "_started", "_during", True, day_bucket("at"))
    counted = placed.filter((F.col("_turn") == 1) & (F.col("at") <= _later("_during.fin"))).groupBy("db_id", F.col("_during.inicio").alias("inicio")).agg(
        F.count(F.lit(1)).alias("alertas")
    )
    return found.join(counted, ["db_id", "inicio"], "left").select(
        "db_id", "inicio", "fin", *KINDS, F.coalesce("alertas", F.lit(0)).alias("alertas")
    )
