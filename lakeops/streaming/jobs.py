"""Streaming jobs. Each reads a folder of Parquet files as a stream (one file per trigger, in
arrival order), keeps its state in a checkpoint below ``root`` and writes an exactly-once sink;
``*_result`` readers turn the sink into the job's current answer. Running again with the same
``root`` resumes from the checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from lakeops.functions import from_cents
from lakeops.operators import concurrency, health, ledger, replication, workload
from lakeops.operators.ordering import latest_per_key
from lakeops.sources.feeds import parse_web_lines
from lakeops.streaming import fold


SLICES = 8  # steps of the allowed lateness in which rows become final


def source(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def run_available(writer, timeout_sec: float | None = None) -> None:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_sec)
    if query.exception() is not None:
        raise query.exception()


def _folded(rows: DataFrame, key: str, event_time: str, delay: str, fold_args: tuple, schema: str, root: str, name: str, untimed: dict | None = None) -> None:
    """Fold a stream per key in event-time order and append the results to ``{root}/{name}``. The state that
    a batch leaves is written below ``{root}/_state``, where two places take turns, so that a batch that
    stopped can be repeated from the state before it. The newest row always stays in the state, so its time is
    read from there and the rows of a batch are computed once."""
    step, row_id, time, initial, output = fold_args
    delay_us = int(pd.Timedelta(delay).total_seconds() * 1_000_000)
    step_us = max(1_000_000, delay_us // SLICES)
    schema = f"{schema}, version long, late boolean"
    columns = [field.split()[0] for field in schema.split(", ")]
    state_columns = [field.split()[0] for field in fold.STATE.split(", ")]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        state = s.read.parquet(f"{root}/_state/{(batch_id - 1) % 2}") if batch_id else s.createDataFrame([], fold.STATE)
        before = state.agg(F.max("_time")).first()[0]
        cut = None if before is None else (before - delay_us) // step_us * step_us
        fresh = batch.drop(event_time).withColumns({"_key": F.col(key), "_time": F.col(time), "_id": F.col(row_id), "_state": F.lit(None).cast("string")})
        both = fresh.unionByName(state, allowMissingColumns=True)
        arranged = both.repartition("_key").sortWithinPartitions("_key", "_time", "_id", F.col("_state").isNull())
        walk = fold.SortedFold(step, initial, output, schema, cut, batch_id + 1, untimed)
        folded = arranged.mapInArrow(walk, f"{schema}, {fold.STATE}").persist(StorageLevel.DISK_ONLY)
        folded.where("version is not null").select(*columns).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
        folded.where("_state is not null").select(*state_columns).write.mode("overwrite").parquet(f"{root}/_state/{batch_id % 2}")
        folded.unpersist()

    run_available(rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/_checkpoint"))


def _final(rows: DataFrame, row_id: str, key: str) -> tuple[DataFrame, DataFrame]:
    """The latest version of every folded row, and the keys that have late rows."""
    return latest_per_key(rows.where("not late"), [row_id], ["version"]), rows.where("late").select(key).distinct()


def _rerun(streamed: DataFrame, late_keys: DataFrame, key: str, whole: DataFrame | None, batch) -> DataFrame:
    """``streamed``, where keys with late rows have what ``batch`` makes of their ``whole`` input."""
    if whole is None:
        return streamed
    again = batch(whole.join(late_keys, key, "left_semi"))
    return streamed.join(late_keys, key, "left_anti").unionByName(again.select(*streamed.columns)).select(*streamed.columns)


def late_rows(spark: SparkSession, root: str, name: str = "graded") -> DataFrame:
    """Rows that came after their time was final, as folded streams put them aside."""
    return spark.read.parquet(f"{root}/{name}").where("late").drop("late", "version", "batch_id")


def _read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- web sales ingest


SALE_STREAM_COLUMNS = ["id_venta", "record_id", "received_at", "fecha", "id_cliente", "cantidad", "precio_unitario", "evento"]
SALE_STREAM_SCHEMA = (
    "id_venta bigint, record_id bigint, received_at timestamp, fecha string, id_cliente bigint, cantidad bigint, "
    "precio_unitario double, evento string, batch_id bigint"
)


def stream_sales_ingest(spark: SparkSession, folder: str, schema: T.StructType, root: str, delay: dt.timedelta = dt.timedelta(days=100)) -> None:
    """Continuously parse web lines: unparsable lines go to quarantine (with record id); the
    earliest arrival of each sale id is kept and later redeliveries within ``delay`` dropped."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        parsed = parse_web_lines(batch).cache()
        bad = parsed.filter(~F.col("parsed")).select("record_id")
        batch.join(bad, "record_id", "left_semi").select("record_id", "received_at", "line").withColumn(
            "batch_id", F.lit(batch_id)
        ).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        good = parsed.filter(F.col("parsed") & F.col("id_venta").isNotNull())
        first = latest_per_key(good.select(*SALE_STREAM_COLUMNS), ["id_venta"], ["received_at", "record_id"], smallest=True)
        horizon = first.agg(F.min("received_at").alias("_lo"))
        earlier = _read_or_empty(s, f"{root}/sales", SALE_STREAM_SCHEMA).filter(F.col("batch_id") < batch_id)
        recent = earlier.crossJoin(F.broadcast(horizon)).filter(
            F.col("received_at") >= F.col("_lo") - F.make_dt_interval(F.lit(delay.days), F.lit(0), F.lit(0), F.lit(delay.seconds))
        )
        fresh = first.join(recent.select("id_venta"), "id_venta", "left_anti").withColumn("batch_id", F.lit(batch_id))
        fresh.write.mode("overwrite").parquet(f"{root}/sales/batch_id={batch_id}")
        parsed.unpersist()

    writer = source(spark, folder, schema).writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/_checkpoint")
    run_available(writer)


def stream_sales_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/sales").select(*SALE_STREAM_COLUMNS)


# ---------------------------------------------------------------- deadlock events


def stream_deadlock_events(spark: SparkSession, folder: str, schema: T.StructType, recorded: DataFrame, root: str) -> None:
    """Each DEADLOCK transaction arriving on the stream becomes exactly one event, unless it was
    already recorded. However late a transaction comes or comes again, it is compared with the events
    of the day on which it ended, so no state is kept and no row is too late."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        deadlocks = batch.where("lock_type = 'DEADLOCK'").dropDuplicates(["id"])
        events = concurrency.new_deadlock_events(deadlocks, recorded).withColumn("day", F.to_date("detected_at"))
        written = T.StructType([*events.schema.fields, T.StructField("batch_id", T.IntegerType())])
        earlier = _read_or_empty(batch.sparkSession, f"{root}/events", written).where(F.col("batch_id") < batch_id)
        same_days = earlier.select("tx_log_id", "day").join(events.select("day").distinct(), "day", "left_semi")
        fresh = events.join(same_days.select("tx_log_id"), "tx_log_id", "left_anti")
        fresh.write.mode("overwrite").partitionBy("day").parquet(f"{root}/events/batch_id={batch_id}")

    run_available(source(spark, folder, schema).writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/_checkpoint"))


def stream_deadlock_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/events").drop("batch_id", "day")


# ---------------------------------------------------------------- trailing transaction windows


def stream_trailing_stats(spark: SparkSession, folder: str, schema: T.StructType, root: str, length: str = "1 hour", slide: str | None = None) -> None:
    """Windowed counts of transactions by end time: [start, start + length) windows starting at
    multiples of ``slide`` (tumbling when equal). Each trigger writes what its transactions add to
    their windows, so a transaction counts however late it comes and no state is kept."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where("fin is not null").groupBy(F.window("fin", length, slide or length).alias("w")).agg(
            F.count(F.lit(1)).alias("operaciones"),
            F.count_if(F.col("lock_type") == "DEADLOCK").alias("deadlocks"),
            F.count_if(F.col("lock_type") == "TIMEOUT").alias("timeouts"),
            F.sum(F.col("wait_time").cast("bigint")).alias("wait_total"),
        ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *WINDOW_SUMS).write.mode("overwrite").parquet(f"{root}/windows/batch_id={batch_id}")

    run_available(source(spark, folder, schema).writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/_checkpoint"))


WINDOW_SUMS = ["operaciones", "deadlocks", "timeouts", "wait_total"]


def stream_trailing_result(spark: SparkSession, root: str) -> DataFrame:
    windows = spark.read.parquet(f"{root}/windows").groupBy("window_start", "window_end").agg(*[F.sum(c).alias(c) for c in WINDOW_SUMS])
    mean = F.round(F.col("wait_total").cast("decimal(20,0)") / F.col("operaciones"), 0).cast("bigint")
    return windows.select("window_start", "window_end", "operaciones", "deadlocks", "timeouts", mean.alias("wait_promedio_ms"))


# ---------------------------------------------------------------- health grading with state


HEALTH_FOLD_OUT = (
    "sample_id long, db_id long, capture_us long, cpu_pct string, memory_pct string, conn_pct string, "
    "connections long, locks long, disk_usage_mb string, failed boolean, deadlocks long"
)


def stream_health(spark: SparkSession, folder: str, schema: T.StructType, root: str, delay: str = "6 hours", thresholds: health.HealthThresholds = health.HealthThresholds()) -> None:
    """Grade counters as they arrive, out of capture order and up to ``delay`` late. Metrics are
    per sample; deadlock deltas need the previous successful counter of the database, kept as
    state, and are corrected when a late sample lands between two earlier ones."""
    cols = health.metric_columns()
    failed = F.col("collect_error").isNotNull()
    staged = source(spark, folder, schema).select(
        "sample_id",
        "db_id",
        F.unix_micros("capture_time").alias("capture_us"),
        F.when(failed, F.lit("0")).otherwise(cols["cpu_pct"].cast("string")).alias("cpu_pct"),
        F.when(failed, F.lit("0")).otherwise(cols["memory_pct"].cast("string")).alias("memory_pct"),
        F.when(failed, F.lit("0")).otherwise(cols["conn_pct"].cast("string")).alias("conn_pct"),
        F.when(failed, F.lit(0)).otherwise(F.col("conn_count")).alias("connections"),
        F.when(failed, F.lit(0)).otherwise(F.col("lock_count")).alias("locks"),
        F.when(failed, F.lit("0")).otherwise(cols["disk_usage_mb"].cast("string")).alias("disk_usage_mb"),
        failed.alias("failed"),
        "deadlocks_cum",
        "capture_time",
    )
    output = ["sample_id", "db_id", "capture_us", "cpu_pct", "memory_pct", "conn_pct", "connections", "locks", "disk_usage_mb", "failed"]
    _folded(staged, "db_id", "capture_time", delay, (fold.health_step, "sample_id", "capture_us", None, output), HEALTH_FOLD_OUT, root, "graded")


def stream_health_result(spark: SparkSession, root: str, thresholds: health.HealthThresholds = health.HealthThresholds(), counters: DataFrame | None = None) -> DataFrame:
    """All graded samples. With ``counters``, the stream's whole input, databases with late samples are
    graded again from it."""
    rows, late = _final(spark.read.parquet(f"{root}/graded"), "sample_id", "db_id")
    typed = rows.select(
        "sample_id",
        "db_id",
        F.timestamp_micros("capture_us").alias("capture_time"),
        F.col("cpu_pct").cast("decimal(5,2)").alias("cpu_pct"),
        F.col("memory_pct").cast("decimal(5,2)").alias("memory_pct"),
        F.col("conn_pct").cast("decimal(5,2)").alias("conn_pct"),
        F.col("connections").cast("bigint").alias("connections"),
        F.col("locks").cast("bigint").alias("locks"),
        F.col("deadlocks").cast("bigint").alias("deadlocks"),
        F.col("disk_usage_mb").cast("decimal(14,2)").alias("disk_usage_mb"),
        F.when(F.col("failed"), F.lit("x")).alias("collect_error"),
    )
    graded = typed.withColumn("grade", health.grade_of(thresholds)).select(*health.CYCLE_COLUMNS)
    return _rerun(graded, late, "db_id", counters, lambda c: health.graded_samples(c, thresholds))


def stream_latest_gauges(spark: SparkSession, graded_folder: str, root: str) -> None:
    """Keep each database's newest graded sample (by capture time, then sample id) current as
    graded rows stream in; an older sample arriving later never replaces a newer one."""
    graded = spark.readStream.schema(spark.read.parquet(graded_folder).schema).parquet(graded_folder)
    newest = graded.where("not late").groupBy("db_id").agg(F.max(F.struct("capture_us", "sample_id", "version", "cpu_pct", "connections", "deadlocks", "failed", "locks", "memory_pct", "conn_pct")).alias("g"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("db_id", "g.*", F.lit(batch_id).alias("batch_id")).write.mode("overwrite").parquet(f"{root}/gauges/batch_id={batch_id}")

    writer = newest.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", f"{root}/_checkpoint")
    run_available(writer)


def stream_gauges_result(spark: SparkSession, root: str, graded_root: str, connections: DataFrame) -> DataFrame:
    """Current gauges per database; the grade of the newest sample comes from the graded stream's
    latest version of that sample."""
    newest = latest_per_key(spark.read.parquet(f"{root}/gauges"), ["db_id"], ["capture_us", "sample_id"])
    graded = stream_health_result(spark, graded_root).select("sample_id", "grade")
    latest = newest.select("db_id", "sample_id", F.col("cpu_pct").cast("decimal(5,2)").alias("cpu_pct"), "connections").join(graded, "sample_id")
    names = connections.select(F.col("id").alias("db_id"), "nombre")
    return health.health_gauges(latest.join(names, "db_id"))


# ---------------------------------------------------------------- replication polls


LAG_FOLD_OUT = "id long, primary_id long, captured_us long, lag_seconds double, scenario string"


def stream_graded_lag(spark: SparkSession, folder: str, schema: T.StructType, root: str, delay: str = "1 hour") -> None:
    """Grade lag polls as they arrive and carry each primary's latest scenario label forward."""
    staged = source(spark, folder, schema).select(
        "id", "primary_id", F.unix_micros("captured_at").alias("captured_us"), "lag_seconds", "scenario_label", "captured_at"
    )
    output = ["id", "primary_id", "captured_us", "lag_seconds"]
    _folded(staged, "primary_id", "captured_at", delay, (fold.label_step, "id", "captured_us", None, output), LAG_FOLD_OUT, root, "graded")


def stream_graded_lag_result(spark: SparkSession, root: str, polls: DataFrame | None = None) -> DataFrame:
    """All graded polls. With ``polls``, the stream's whole input, primaries with late polls are graded
    again from it."""
    rows, late = _final(spark.read.parquet(f"{root}/graded"), "id", "primary_id")
    graded = rows.select(
        "id", "primary_id", F.coalesce("lag_seconds", F.lit(0.0)).alias("lag"), replication.lag_grade_of(F.col("lag_seconds")).alias("grade"), "scenario"
    )
    return _rerun(graded, late, "primary_id", polls, replication.graded_lag)


# ---------------------------------------------------------------- statement sampling


def stream_statement_sampling(spark: SparkSession, folder: str, schema: T.StructType, root: str) -> None:
    """Keep per-statement statistics current as the statement log streams in."""
    log = source(spark, folder, schema).filter(F.col("source_queryid").isNotNull())
    stats = log.groupBy("db_id", "source_queryid").agg(
        F.max(F.struct("id", "query_text")).alias("_latest"),
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.coalesce(F.col("rows_returned"), F.lit(0))).alias("total_rows"),
        F.sum("duration_ms").alias("total_ms"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "db_id", "source_queryid", F.col("_latest.query_text").alias("query"), "calls", "total_rows", "total_ms", F.lit(batch_id).alias("batch_id")
        ).write.mode("overwrite").parquet(f"{root}/stats/batch_id={batch_id}")

    writer = stats.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", f"{root}/_checkpoint")
    run_available(writer)


def stream_statement_result(spark: SparkSession, root: str, n: int = 40, min_ms: float = 0) -> DataFrame:
    stats = latest_per_key(spark.read.parquet(f"{root}/stats"), ["db_id", "source_queryid"], ["batch_id"])
    stats = stats.withColumn("mean_ms", F.col("total_ms") / F.col("calls"))
    top = workload.top_statements(stats, n, min_ms)
    return top.select("db_id", "source_queryid", "mean_ms", workload.speed_class("mean_ms").alias("speed_class"))


# ---------------------------------------------------------------- stock ledger


LEDGER_FOLD_OUT = "id long, producto_id long, accepted boolean, reason string, stock_after_cents long"


def stream_ledger(spark: SparkSession, folder: str, schema: T.StructType, root: str, delay: str = "1 day") -> None:
    """Keep stock balances current as movements stream in any order: decisions follow (ts, id)
    order, and a late movement re-decides the movements after it within the lateness allowed."""
    staged = source(spark, folder, schema).select(
        "id",
        "producto_id",
        F.unix_micros("ts_event").alias("ts_us"),
        "is_inflow",
        (F.col("cantidad").cast("decimal(20,2)") * 100).cast("bigint").alias("amount_cents"),
        "ts_event",
    )
    # A movement without a time sorts before every other one of its product, so its decision
    # never depends on the others: refused, with the opening stock (0).
    untimed = {"accepted": False, "reason": "missing_time", "stock_after_cents": 0}
    _folded(staged, "producto_id", "ts_event", delay, (fold.ledger_step, "id", "ts_us", 0, ["id", "producto_id"]), LEDGER_FOLD_OUT, root, "ledger", untimed)


def stream_ledger_result(spark: SparkSession, root: str, movements: DataFrame | None = None) -> DataFrame:
    """The decision on every movement. With ``movements``, the stream's whole input, products with late
    movements are decided again from it."""
    rows, late = _final(spark.read.parquet(f"{root}/ledger"), "id", "producto_id")
    decided = rows.select("id", "producto_id", "accepted", from_cents("stock_after_cents").alias("stock_after"))

    def batch(moves: DataFrame) -> DataFrame:
        return ledger.stock_ledger(moves.withColumn("ts", F.col("ts_event")).withColumn("tipo", F.lit(None).cast("string")))

    return _rerun(decided, late, "producto_id", movements, batch)


# ---------------------------------------------------------------- alert engine


ALERT_LATEST_SCHEMA = "db_id bigint, capture_time timestamp, sample_id bigint, cpu_pct decimal(5,2), memory_pct decimal(5,2), connections bigint, batch_id bigint"


def stream_alerts(
    spark: SparkSession,
    counters_folder: str,
    schema: T.StructType,
    connections: DataFrame,
    fleet: dict[str, DataFrame],
    changes_path: str,
    alert_table: str,
    root: str,
    every: str | None = None,
) -> StreamingQuery | None:
    """The alert engine as a stream over health counters: on every trigger the newest sample per
    database so far is updated, the rules are read again from the control changes at ``changes_path``, all
    that held at the latest capture time so far are evaluated at that time, their cooldown is checked against
    the alerts already in ``alert_table``, and new OPEN alerts are appended to it. So an edit needs no restart
    and counts from its own time, also where samples are caught up on later.
    ``fleet`` holds the deadlock_events, lag_samples and backup_history tables. With ``every``
    (e.g. '45 seconds') the running query is returned; otherwise it processes what is
    available and stops."""
    from lakeops.operators import alerts, backups

    cols = health.metric_columns()
    failed = F.col("collect_error").isNotNull()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = batch.select(
            "db_id", "capture_time", "sample_id",
            F.when(failed, F.lit(0)).otherwise(cols["cpu_pct"]).cast("decimal(5,2)").alias("cpu_pct"),
            F.when(failed, F.lit(0)).otherwise(cols["memory_pct"]).cast("decimal(5,2)").alias("memory_pct"),
            F.when(failed, F.lit(0)).otherwise(F.col("conn_count")).cast("bigint").alias("connections"),
        )
        # Every batch writes the newest sample of all databases, so the previous one has all that came before.
        earlier = _read_or_empty(s, f"{root}/latest", ALERT_LATEST_SCHEMA).filter(F.col("batch_id") == batch_id - 1).drop("batch_id")
        latest = latest_per_key(earlier.unionByName(fresh), ["db_id"], ["capture_time", "sample_id"])
        latest.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/latest/batch_id={batch_id}")
        latest = s.read.parquet(f"{root}/latest/batch_id={batch_id}")
        micros = latest.agg(F.max(F.unix_micros("capture_time"))).first()[0]
        if micros is None:
            return
        as_of = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)
        rules = alerts.rules_in_force(s.read.parquet(changes_path), as_of)
        gaps = backups.backup_rpo_gap(fleet["backup_history"])
        hits = (
            alerts.alert_metric_threshold(latest, connections, rules)
            .unionByName(alerts.alert_conn_pressure(latest, connections, rules))
            .unionByName(alerts.alert_deadlock_window(fleet["deadlock_events"], rules, as_of))
            .unionByName(alerts.alert_replication_lag(fleet["lag_samples"].filter(F.col("captured_at") <= F.lit(as_of)), rules))
            .unionByName(alerts.alert_backup_sla(gaps, rules, as_of))
        )
        log = s.read.parquet(alert_table)
        if "batch_id" in log.columns:
            log = log.filter(F.col("batch_id").isNull() | (F.col("batch_id") < batch_id))
        new = alerts.new_alerts(alerts.alert_cooldown(hits, log, rules, as_of), rules, as_of)
        new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{alert_table}/batch_id={batch_id}")

    writer = source(spark, counters_folder, schema).writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/_checkpoint")
    if every:
        return writer.trigger(processingTime=every).start()
    run_available(writer)
    return None


def stream_alerts_result(spark: SparkSession, alert_table: str) -> DataFrame:
    """Alerts emitted by the streaming engine (those carrying a batch id)."""
    log = spark.read.parquet(alert_table)
    return log.filter(F.col("batch_id").isNotNull())
