"""Database health: raw counters -> metrics -> counter deltas -> grades, and the views built on them.

A sample is one poll of one database. Redelivered copies share a ``sample_id`` and are identical,
so they are dropped by key. A failed poll (``collect_error`` set) has no counters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions import clamp, half_up, pct
from lakeops.functions.timefns import MICROS_PER_DAY, in_window, ts_lit
from lakeops.operators.ordering import day_bucket, last_non_null, latest_per_key

GRADES = ["HEALTHY", "WARNING", "CRITICAL"]


@dataclass(frozen=True)
class HealthThresholds:
    """Warning / critical tiers; a metric at or above a tier reaches it."""

    cpu_warning: float = 70
    cpu_critical: float = 85
    memory_warning: float = 70
    memory_critical: float = 85
    conn_warning: float = 60
    conn_critical: float = 80
    locks_warning: int = 80
    locks_critical: int = 250
    deadlocks_warning: int = 1
    deadlocks_critical: int = 3


def distinct_samples(counters: DataFrame) -> DataFrame:
    """One row per sample id (redelivered copies are identical)."""
    return counters.dropDuplicates(["sample_id"])


def _failed() -> Column:
    return F.col("collect_error").isNotNull()


def _hundredths(num: Column, den: Column, type_name: str) -> Column:
    """num / den rounded half-up once, to 2 decimals; exact, since it divides whole numbers."""
    num, den = num.cast("decimal(20,0)"), den.cast("decimal(20,0)")
    steps = F.call_function("div", num * F.lit(200).cast("decimal(3,0)") + den, den * F.lit(2).cast("decimal(1,0)"))
    return (steps.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(type_name)


def _ratio_pct(num: Column, den: Column) -> Column:
    """100 * num / den rounded half-up to 2 decimals, clamped to 0..100, 0 on a zero divisor."""
    share = _hundredths(100 * clamp(num, 0, den), F.nullif(den, F.lit(0)), "decimal(5,2)")
    return F.when(den == 0, F.lit(0)).otherwise(share).cast("decimal(5,2)")


def metric_columns() -> dict[str, Column]:
    hits = F.col("blks_hit")
    reads = F.col("blks_read")
    return {
        "cpu_pct": _ratio_pct(reads, hits + reads),
        "memory_pct": _ratio_pct(F.col("idle_tx"), F.col("max_conn")),
        "conn_pct": _ratio_pct(F.col("conn_count"), F.col("max_conn")),
        "disk_usage_mb": _hundredths(F.col("disk_bytes"), F.lit(1048576), "decimal(14,2)"),
    }


def health_metrics(counters: DataFrame) -> DataFrame:
    """Percentages and size per distinct sample; null for a failed sample."""
    cols = metric_columns()
    return distinct_samples(counters).select(
        "sample_id", "db_id", *[F.when(~_failed(), c).alias(n) for n, c in cols.items()]
    )


def _with_deadlock_delta(samples: DataFrame) -> DataFrame:
    """Adds ``deadlocks``: the per-database increment of deadlocks_cum over successful samples in
    (capture_time, sample_id) order - 0 for the first, the value itself after a drop (a server
    restart), else the difference; failed samples have 0 and do not move the baseline. The
    previous successful counter is carried forward in day slices, so a database with a very long
    history is not handled by a single task."""
    staged = samples.withColumn("_ok_cum", F.when(~_failed(), F.col("deadlocks_cum")))
    prev = last_non_null(staged, ["db_id"], ["capture_time", "sample_id"], "_ok_cum", "_prev", False, day_bucket("capture_time"))
    cur = F.col("_ok_cum")
    delta = (
        F.when(_failed() | cur.isNull() | F.col("_prev").isNull(), F.lit(0))
        .when(cur < F.col("_prev"), cur)
        .otherwise(cur - F.col("_prev"))
    )
    return prev.withColumn("deadlocks", delta.cast("bigint")).drop("_ok_cum", "_prev")


def counter_delta(samples: DataFrame) -> DataFrame:
    """Cumulative deadlock counter to per-sample increments (see ``_with_deadlock_delta``)."""
    staged = samples.select("sample_id", "db_id", "capture_time", "collect_error", "deadlocks_cum")
    return _with_deadlock_delta(staged).select("sample_id", "db_id", "capture_time", "deadlocks")


def _tier(value: Column, warning, critical) -> Column:
    return F.when(value >= critical, 2).when(value >= warning, 1).otherwise(0)


def grade_of(t: HealthThresholds) -> Column:
    worst = F.greatest(
        _tier(F.col("cpu_pct"), t.cpu_warning, t.cpu_critical),
        _tier(F.col("memory_pct"), t.memory_warning, t.memory_critical),
        _tier(F.col("conn_pct"), t.conn_warning, t.conn_critical),
        _tier(F.col("locks"), t.locks_warning, t.locks_critical),
        _tier(F.col("deadlocks"), t.deadlocks_warning, t.deadlocks_critical),
    )
    return F.when(_failed(), F.lit("CRITICAL")).otherwise(
        F.element_at(F.array(*[F.lit(g) for g in GRADES]), worst + 1)
    )


CYCLE_COLUMNS = [
    "sample_id",
    "db_id",
    "capture_time",
    "cpu_pct",
    "memory_pct",
    "conn_pct",
    "connections",
    "locks",
    "deadlocks",
    "disk_usage_mb",
    "grade",
]


def graded_samples(counters: DataFrame, thresholds: HealthThresholds = HealthThresholds()) -> DataFrame:
    """One graded metric row per distinct sample. A failed sample is CRITICAL with every metric 0.
    Metrics are per row; the deadlock delta is carried along in the same pass (no self-join)."""
    cols = metric_columns()

    def zero_if_failed(c: Column, type_name: str) -> Column:
        return F.when(_failed(), F.lit(0)).otherwise(c).cast(type_name)

    staged = distinct_samples(counters).select(
        "sample_id",
        "db_id",
        "capture_time",
        "collect_error",
        "deadlocks_cum",
        zero_if_failed(cols["cpu_pct"], "decimal(5,2)").alias("cpu_pct"),
        zero_if_failed(cols["memory_pct"], "decimal(5,2)").alias("memory_pct"),
        zero_if_failed(cols["conn_pct"], "decimal(5,2)").alias("conn_pct"),
        zero_if_failed(F.col("conn_count"), "bigint").alias("connections"),
        zero_if_failed(F.col("lock_count"), "bigint").alias("locks"),
        zero_if_failed(cols["disk_usage_mb"], "decimal(14,2)").alias("disk_usage_mb"),
    )
    return _with_deadlock_delta(staged).withColumn("grade", grade_of(thresholds)).select(*CYCLE_COLUMNS)


def health_grade(counters: DataFrame, thresholds: HealthThresholds = HealthThresholds()) -> DataFrame:
    return graded_samples(counters, thresholds).select("sample_id", "db_id", "grade")


def latest_graded(graded: DataFrame) -> DataFrame:
    """Newest graded sample per database by (capture_time, sample_id)."""
    return latest_per_key(graded, ["db_id"], ["capture_time", "sample_id"])


def latest_health(graded: DataFrame, connections: DataFrame) -> DataFrame:
    """Newest graded sample per database with the connection's name and engine."""
    latest = latest_graded(graded)
    conns = connections.select(F.col("id").alias("db_id"), "nombre", "motor")
    return latest.join(conns, "db_id").select(
        "db_id", "nombre", "motor", "sample_id", "capture_time", "cpu_pct", "memory_pct", "conn_pct", "locks", "deadlocks", "grade"
    )


def performance_series(graded: DataFrame, connections: DataFrame) -> DataFrame:
    """Every graded sample of a registered database with the connection name."""
    conns = connections.select(F.col("id").alias("db_id"), "nombre")
    return graded.join(conns, "db_id").select(
        "sample_id", "db_id", "nombre", "capture_time", "cpu_pct", "memory_pct", "connections", "grade"
    )


def availability_by_db(graded: DataFrame, connections: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Share of HEALTHY samples per registered database in [as_of - days, as_of]. A database
    without samples counts as 0 healthy of 1."""
    recent = graded.filter(in_window("capture_time", as_of, dt.timedelta(days=days), include_start=True))
    per_db = recent.groupBy("db_id").agg(
        F.count_if(F.col("grade") == "HEALTHY").alias("healthy"), F.count(F.lit(1)).alias("total")
    )
    conns = connections.select(F.col("id").alias("db_id"), "nombre")
    joined = conns.join(per_db, "db_id", "left")
    healthy = F.coalesce(F.col("healthy"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total"), F.lit(1)).cast("bigint")
    return joined.select(
        "db_id", "nombre", healthy.alias("healthy"), total.alias("total"), pct(healthy, total, 2, "decimal(5,2)").alias("availability_pct")
    )


def availability_global(availability: DataFrame, target_pct: float = 99.9) -> DataFrame:
    """Unweighted mean of per-database availability beside the target."""
    target = F.lit(target_pct).cast("decimal(5,2)")
    return availability.agg(half_up(F.avg("availability_pct"), 2, "decimal(5,2)").alias("availability_pct")).select(
        "availability_pct", target.alias("target_pct"), (F.col("availability_pct") >= target).alias("meets_target")
    )


def health_gauges(latest: DataFrame) -> DataFrame:
    """Three labelled gauges per database: cpu, connections and grade as 0/1/2."""
    code = F.array_position(F.array(*[F.lit(g) for g in GRADES]), F.col("grade")) - 1
    staged = latest.select(
        "db_id",
        "nombre",
        F.col("cpu_pct").cast("double").alias("cpu_pct"),
        F.col("connections").cast("double").alias("connections"),
        code.cast("double").alias("health_grade"),
    )
    return staged.unpivot(["db_id", "nombre"], ["cpu_pct", "connections", "health_grade"], "metrica", "valor")


def metric_history(graded: DataFrame, n: int = 60) -> DataFrame:
    """Latest n samples per database, returned oldest first with positions 1..n."""
    newest = Window.partitionBy("db_id").orderBy(F.desc("capture_time"), F.desc("sample_id"))
    kept = graded.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= n)
    oldest = Window.partitionBy("db_id").orderBy("capture_time", "sample_id")
    return kept.select(
        "db_id", F.row_number().over(oldest).cast("int").alias("pos"), "sample_id", "capture_time", "cpu_pct", "grade"
    )


def disk_growth_forecast(counters: DataFrame, connections: DataFrame, as_of: dt.datetime, horizon_days: int = 90, days: int = 30) -> DataFrame:
    """Per registered database the least-squares line through its disk use of the last ``days`` days, and where
    it leads ``horizon_days`` after ``as_of`` (at least 0). Both are null with samples at fewer than two times.

    The sums are whole numbers (microseconds and hundredths of a MB), exact in any order of arrival. Before
    they are divided they are moved to the whole mean, so that no digits cancel out.
    """
    recent = counters.filter(in_window("capture_time", as_of, dt.timedelta(days=days), include_start=True) & ~_failed())
    sampled = distinct_samples(recent).select("db_id", "sample_id", "capture_time", metric_columns()["disk_usage_mb"].alias("disk"))
    whole = "decimal(38,0)"
    points = sampled.filter("disk is not null").withColumns({
        "x": (F.unix_micros("capture_time") - F.unix_micros(ts_lit(as_of))).cast("decimal(14,0)"),
        "y": (F.col("disk") * 100).cast("decimal(16,0)"),
    })
    x, y = F.col("x"), F.col("y")
    sums = points.groupBy("db_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("capture_time", "sample_id", "disk")).alias("last"), (F.min("x") < F.max("x")).alias("moves"),
        *[F.sum(c).cast(whole).alias(name) for name, c in {"sx": x, "sy": y, "sxx": x * x, "sxy": x * y}.items()],
    )
    for axis in ("x", "y"):
        mean = F.call_function("div", F.col(f"s{axis}"), F.col("n").cast("decimal(20,0)"))
        sums = sums.withColumn(f"m{axis}", mean.cast("decimal(17,0)"))
        sums = sums.withColumn(f"r{axis}", (F.col(f"s{axis}") - F.col(f"m{axis}") * F.col("n")).cast("double"))

    def about_mean(a: str, b: str) -> Column:
        product = F.col(f"s{a}{b}") - F.col(f"m{a}") * F.col(f"s{b}") - F.col(f"m{b}") * F.col(f"s{a}") + F.col(f"m{a}") * F.col(f"m{b}") * F.col("n")
        return product.cast("double") - F.col(f"r{a}") * F.col(f"r{b}") / F.col("n")

    slope = F.when(F.col("moves"), about_mean("x", "y") / about_mean("x", "x"))
    ahead = F.lit(float(horizon_days * MICROS_PER_DAY)) - F.col("sx").cast("double") / F.col("n")
    trend = sums.withColumn("slope", slope).select(
        "db_id", "n", "last.disk", (F.col("slope") * (MICROS_PER_DAY / 100)).alias("mb_por_dia"),
        ((F.col("sy").cast("double") / F.col("n") + F.col("slope") * ahead) / 100).alias("_ahead"),
    )
    return connections.select(F.col("id").alias("db_id")).join(trend, "db_id", "left").select(
        "db_id", F.coalesce("n", F.lit(0)).alias("muestras"), F.col("disk").alias("actual_mb"), "mb_por_dia",
        F.when(F.col("_ahead").isNotNull(), F.greatest("_ahead", F.lit(0.0))).alias("previsto_mb"),
    )


def connection_status(connections: DataFrame, counters: DataFrame) -> DataFrame:
    """Status after the latest probe (newest sample by (capture_time, sample_id)): ACTIVE on
    success, ERROR on failure. Only PostgreSQL databases are polled; others keep their status."""
    probes = latest_per_key(
        counters.select("db_id", "capture_time", "sample_id", "collect_error"), ["db_id"], ["capture_time", "sample_id"]
    ).select(F.col("db_id").alias("id"), F.lit(True).alias("_probed"), "collect_error")
    joined = connections.select("id", "motor", "status").join(probes, "id", "left")
    after = (
        F.when((F.col("motor") == "POSTGRESQL") & F.col("_probed").isNotNull(),
               F.when(F.col("collect_error").isNull(), F.lit("ACTIVE")).otherwise(F.lit("ERROR")))
        .otherwise(F.col("status"))
    )
    return joined.select("id", F.col("status").alias("status_before"), after.alias("status_after"))


def decrypt_secrets(connections: DataFrame, key: bytes | None) -> DataFrame:
    """Stored passwords decoded by their algorithm tag: 'plain' is UTF-8 bytes; 'aes-gcm' is
    nonce(12) + tag(16) + ciphertext under AES-256-GCM without associated data. Short, corrupt,
    non-UTF-8 or unknown-tag secrets give null, and so do encrypted secrets when no key is given."""
    blob = F.col("password_ciphertext")
    algo = F.col("password_algo")
    # Spark expects nonce + ciphertext + tag, so the stored tag moves to the end.
    spark_layout = F.concat(F.substring(blob, 1, 12), F.substring(blob, 29, 1 << 30), F.substring(blob, 13, 16))
    if key is None:
        aes = F.lit(None).cast("binary")
    else:
        # The key comes from a one-row table: as a literal it would show in plans and event logs.
        spark = connections.sparkSession
        keys = spark.createDataFrame(spark.sparkContext.parallelize([(bytearray(key),)], 1), "_key binary")
        connections = connections.crossJoin(F.broadcast(keys))
        aes = F.try_aes_decrypt(spark_layout, F.col("_key"), F.lit("GCM"), F.lit("DEFAULT"), F.lit(bytearray()))
    plain_text = F.try_validate_utf8(blob.cast("string"))
    aes_text = F.when(F.length(blob) >= 28, F.try_validate_utf8(aes.cast("string")))
    password = F.when(algo == "plain", plain_text).when(algo == "aes-gcm", aes_text)
    return connections.select("id", password.alias("password"))


def active_targets(connections: DataFrame) -> DataFrame:
    """Registered PostgreSQL databases with ACTIVE status, without secrets, by id."""
    return (
        connections.filter((F.col("motor") == "POSTGRESQL") & (F.col("status") == "ACTIVE"))
        .select("id", "nombre", "host", "port", "database_name", "user_name")
        .orderBy("id")
    )
