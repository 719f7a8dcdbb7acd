"""Replication lag polls: grades, scenario labels carried forward, worst standby per poll, the
newest sample per primary, and the dashboard's cache-efficiency figures."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.functions import half_up
from lakeops.functions.timefns import in_window
from lakeops.operators.ordering import day_bucket, last_non_null, latest_n_oldest_first, latest_per_key


@dataclass(frozen=True)
class LagThresholds:
    acceptable_max_sec: float = 2.0
    warning_ceiling_sec: float = 5.0
    critical_min_sec: float = 20.0


def lag_grade_of(lag, t: LagThresholds = LagThresholds()):
    """<= acceptable ACCEPTABLE, >= critical CRITICAL, else WARNING (the warning ceiling is not
    used); a null lag counts as 0."""
    lag = F.coalesce(lag, F.lit(0.0))
    return F.when(lag <= t.acceptable_max_sec, "ACCEPTABLE").when(lag >= t.critical_min_sec, "CRITICAL").otherwise("WARNING")


def lag_grade(samples: DataFrame, t: LagThresholds = LagThresholds()) -> DataFrame:
    return samples.select("id", "lag_seconds", lag_grade_of(F.col("lag_seconds"), t).alias("grade"))


def graded_lag(samples: DataFrame, t: LagThresholds = LagThresholds()) -> DataFrame:
    """Every poll graded, with the latest non-null scenario label of its primary so far (carried
    forward in day slices)."""
    labelled = last_non_null(samples, ["primary_id"], ["captured_at", "id"], "scenario_label", "scenario", True, day_bucket("captured_at"))
    return labelled.select(
        "id",
        "primary_id",
        "captured_at",
        F.coalesce(F.col("lag_seconds"), F.lit(0.0)).alias("lag"),
        F.col("standby_state").isNull().alias("no_standby"),
        lag_grade_of(F.col("lag_seconds"), t).alias("grade"),
        "scenario",
    )


def worst_replica_lag(monitor_log: DataFrame) -> DataFrame:
    """Per replication poll the standby with the most lag (unknown lags last, equal ones by id), with the
    scenario that last started on the primary by then. A poll that no standby answered has lag 0."""
    worst = monitor_log.filter("kind = 'STANDBY'").groupBy(F.col("poll_id").alias("id")).agg(
        F.max(F.struct("replay_lag_sec", (-F.col("id")).alias("earliest"), "state", "client_addr")).alias("_worst")
    )
    is_poll = F.col("kind") == "POLL"
    timeline = monitor_log.filter(is_poll | ((F.col("kind") == "SCENARIO") & F.col("db_id").isNotNull())).select(
        "id", "db_id", "noted_at", is_poll.alias("is_poll"), F.when(~is_poll, F.struct("scenario")).alias("_started")
    )
    labelled = last_non_null(timeline, ["db_id"], ["noted_at", "is_poll", "id"], "_started", "_running", True, day_bucket("noted_at"))
    answered = F.col("_worst").isNotNull()
    return labelled.filter("is_poll").join(worst, "id", "left").select(
        "id",
        F.col("db_id").alias("primary_id"),
        F.col("noted_at").alias("polled_at"),
        F.coalesce("_worst.replay_lag_sec", F.lit(0.0)).alias("lag_seconds"),
        F.when(answered, F.col("_worst.state")).otherwise("no_standby").alias("standby_state"),
        F.when(answered, F.coalesce(F.substring_index("_worst.client_addr", "/", 1), F.lit("unknown"))).alias("sender_host"),
        F.col("_running.scenario").alias("scenario_label"),
    )


def lag_history(samples: DataFrame, n: int = 120, t: LagThresholds = LagThresholds()) -> DataFrame:
    """The latest ``n`` graded polls per primary, returned oldest first (pos 1 = oldest)."""
    graded = graded_lag(samples, t)
    return latest_n_oldest_first(graded, ["primary_id"], ["captured_at", "id"], n).select(
        "primary_id", "pos", "id", "captured_at", "lag", "grade"
    )


def latest_lag(samples: DataFrame, t: LagThresholds = LagThresholds()) -> DataFrame:
    """Newest sample per primary (captured_at, then id) beside the lag thresholds."""
    newest = latest_per_key(samples.select("primary_id", "id", "lag_seconds", "captured_at"), ["primary_id"], ["captured_at", "id"])
    return newest.select(
        "primary_id",
        "id",
        "lag_seconds",
        "captured_at",
        F.lit(t.acceptable_max_sec).alias("acceptable_max_sec"),
        F.lit(t.warning_ceiling_sec).alias("warning_ceiling_sec"),
        F.lit(t.critical_min_sec).alias("critical_min_sec"),
    )


def cache_hit_ratio(cache_events: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Hits, misses, hit ratio (4 decimals, null when none) and mean latency per outcome
    (3 decimals) of cache events in the trailing window. A manual invalidation is a 0 ms MISS."""
    recent = cache_events.filter(in_window("created_at", as_of, dt.timedelta(hours=hours), include_start=False))
    hit = F.col("outcome") == "HIT"
    miss = F.col("outcome") == "MISS"
    staged = recent.agg(
        F.count_if(hit).alias("hits"),
        F.count_if(miss).alias("misses"),
        F.avg(F.when(hit, F.col("latency_ms"))).alias("_lh"),
        F.avg(F.when(miss, F.col("latency_ms"))).alias("_lm"),
    )
    ratio = F.try_divide(F.col("hits").cast("decimal(20,0)"), (F.col("hits") + F.col("misses")).cast("decimal(20,0)"))
    return staged.select(
        "hits",
        "misses",
        half_up(ratio, 4, "decimal(6,4)").alias("hit_ratio"),
        half_up("_lh", 3, "decimal(14,3)").alias("avg_latency_hit_ms"),
        half_up("_lm", 3, "decimal(14,3)").alias("avg_latency_miss_ms"),
    )


def dashboard_summary(samples: DataFrame, cache_events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: lag samples, mean lag (0 if none) and latest poll of the last 6 hours, beside the
    24-hour cache hits, misses and ratio (0 when null)."""
    lag = samples.filter(in_window("captured_at", as_of, dt.timedelta(hours=6), include_start=False)).agg(
        F.count(F.lit(1)).alias("lag_samples"),
        F.coalesce(F.avg("lag_seconds"), F.lit(0.0)).alias("avg_lag_sec"),
        F.max("captured_at").alias("latest_at"),
    )
    cache = cache_hit_ratio(cache_events, as_of).select(
        "hits", "misses", F.coalesce("hit_ratio", F.lit(0).cast("decimal(6,4)")).alias("hit_ratio")
    )
    return lag.crossJoin(cache)
