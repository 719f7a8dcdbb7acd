"""Statement-analysis and concurrency jobs over the fleet's statement and transaction logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators import concurrency, workload
from lakeops.operators.ordering import dense_row_index
from lakeops.plans.fleet import AS_OF
from lakeops.session import fresh_dir
from lakeops.sources.files import write_layer
from lakeops.sources.tables import read_table


def _log(spark, d):
    return read_table(spark, d, "query_log")


def _fixes(spark, d):
    return read_table(spark, d, "query_fixes")


def query_speed_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.query_speed_class(_log(spark, data_dir))


def slow_queries_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.slow_queries_recent(_log(spark, data_dir))


def explainable_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.explainable_statements(_log(spark, data_dir))


def optimization_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.optimization_gain(_fixes(spark, data_dir))


def slow_queries_with_fix(spark: SparkSession, data_dir: str, slow_only: bool = False, limit: int | None = None) -> DataFrame:
    return workload.slow_queries_with_fix(_log(spark, data_dir), _fixes(spark, data_dir), slow_only, limit)


def optimization_comparison(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return workload.optimization_comparison(_log(spark, data_dir), _fixes(spark, data_dir), k)


def plan_first_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.plan_first_index(_log(spark, data_dir))


def plan_total_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.plan_total_ms(_log(spark, data_dir))


def top_statements(spark: SparkSession, data_dir: str, n: int = 40, min_ms: float = 0) -> DataFrame:
    return workload.top_statements(workload.statement_stats(_log(spark, data_dir)), n, min_ms)


def apply_optimizations(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.apply_optimizations(_log(spark, data_dir), _fixes(spark, data_dir))


def workload_analysis_into(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Write the enriched statement table (overwrite keyed by id, so reruns add no duplicates)."""
    write_layer(workload.enriched_statements(_log(spark, data_dir)), table)
    return spark.read.parquet(table)


def workload_analysis_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload_analysis_into(spark, data_dir, fresh_dir(spark, "fleet/query_log_enriched"))


# ---------------------------------------------------------------- concurrency


def _tx(spark, d):
    return read_table(spark, d, "tx_log")


def deadlock_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.deadlock_transactions(_tx(spark, data_dir))


def transaction_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.transaction_wait(_tx(spark, data_dir))


def deadlock_details(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    return concurrency.deadlock_details(read_table(spark, data_dir, "deadlock_events"), _tx(spark, data_dir), limit)


def new_deadlock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.new_deadlock_events(_tx(spark, data_dir), read_table(spark, data_dir, "deadlock_events"))


def deadlock_monitor_run(spark: SparkSession, tx_log: DataFrame, events_table: str, report_table: str) -> DataFrame:
    """One monitor run against the event table at ``events_table``: report the per-database
    counts, then append each unrecorded deadlock once. The report is written before the append so
    it describes the table as the run found it."""
    before = spark.read.parquet(events_table)
    write_layer(concurrency.deadlock_tally(tx_log, before), report_table)
    report = spark.read.parquet(report_table)
    new = concurrency.new_deadlock_events(tx_log, before)
    base = before.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    numbered = dense_row_index(new, ["tx_log_id"], out="_n").crossJoin(F.broadcast(base)).withColumn(
        "id", F.col("_base") + F.col("_n")
    )
    appended = numbered.select(
        "id", "db_id", "tx_log_id", "session_id", "detected_at", "resolution_action", "resolved_at",
        F.lit(None).cast("string").alias("detail"),
    )
    appended.write.mode("append").parquet(events_table)
    return report


def deadlock_monitor_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "fleet/deadlock_monitor")
    write_layer(read_table(spark, data_dir, "deadlock_events"), f"{root}/deadlock_events")
    return deadlock_monitor_run(spark, _tx(spark, data_dir), f"{root}/deadlock_events", f"{root}/report")


def concurrency_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return concurrency.concurrency_summary(_tx(spark, data_dir), as_of)


def session_deadlock_tally(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, prefix: str = "sim-w") -> DataFrame:
    return concurrency.session_deadlock_tally(_tx(spark, data_dir), as_of, prefix)


def activity_heatmap(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return concurrency.activity_heatmap(_tx(spark, data_dir), read_table(spark, data_dir, "db_connections"), as_of)


def heatmap_pivot(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return concurrency.heatmap_pivot(activity_heatmap(spark, data_dir, as_of))


def recent_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return concurrency.recent_rows(_tx(spark, data_dir), "fin", n, ["id", "db_id", "session", "lock_type", "fin"])


def session_lock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrency.session_lock_counts(read_table(spark, data_dir, "monitor_log"))


def tuning_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.tuning_followup(read_table(spark, data_dir, "query_fixes"), read_table(spark, data_dir, "query_log"))
