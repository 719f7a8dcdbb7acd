"""Statement workload: speed classes, explainability, plan inspection, tuning attempts and the
per-database slowest statements."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lakeops.functions import half_up, strip_blanks
from lakeops.operators.ordering import day_bucket, latest_per_key
from lakeops.session import ship_with_tasks

ship_with_tasks(__name__)


def speed_class(duration_ms) -> Column:
    """< 100 ms FAST, < 500 MEDIUM, < 2000 SLOW, else CRITICAL."""
    d = F.col(duration_ms) if isinstance(duration_ms, str) else duration_ms
    return F.when(d < 100, "FAST").when(d < 500, "MEDIUM").when(d < 2000, "SLOW").otherwise("CRITICAL")


def query_speed_class(query_log: DataFrame) -> DataFrame:
    return query_log.select("id", "db_id", "duration_ms", speed_class("duration_ms").alias("speed_class"))


def slow_queries_recent(query_log: DataFrame) -> DataFrame:
    """SLOW and CRITICAL statements with a 200-character preview, newest first."""
    classed = query_log.withColumn("speed_class", speed_class("duration_ms"))
    return (
        classed.filter(F.col("speed_class").isin("SLOW", "CRITICAL"))
        .select("id", "db_id", F.substring("query_text", 1, 200).alias("preview"), "duration_ms", "speed_class", "created_at")
        .orderBy(F.desc("created_at"), F.desc("id"))
    )


# Statement kinds that may be explained, and words that make a statement unsafe to explain.
EXPLAINABLE_VERBS = ["SELECT", "WITH", "INSERT", "UPDATE", "DELETE"]
UNSAFE_WORDS = ["EXECUTE", "COMMIT", "BEGIN", "ROLLBACK", "LISTEN", "COPY", "VACUUM", "ALTER", "DROP"]


def is_explainable(text: Column) -> Column:
    t = strip_blanks(text)
    return (
        (F.length(t) >= 1)
        & (F.length(t) <= 12000)
        & ~t.rlike(r"\$[0-9]")
        & t.rlike("(?i)^(" + "|".join(EXPLAINABLE_VERBS) + ")")
        & ~t.rlike(r"(?i)\b(" + "|".join(UNSAFE_WORDS) + r")\b")
    )


def explainable_statements(query_log: DataFrame) -> DataFrame:
    return query_log.filter(F.coalesce(is_explainable(F.col("query_text")), F.lit(False))).select(
        "id", strip_blanks("query_text").alias("statement")
    )


def improvement_pct(before: Column, after: Column) -> Column:
    """round(100 * (before - after) / before, 2) in decimal; 0 unless before > 0."""
    gain = F.try_divide((before - after) * F.lit(100), before)
    return F.when(before > 0, half_up(gain, 2, "decimal(8,2)")).otherwise(F.lit(0).cast("decimal(8,2)"))


def optimization_gain(fixes: DataFrame) -> DataFrame:
    return fixes.select(
        "id", "query_log_id", improvement_pct(F.col("duration_before_ms"), F.col("duration_after_ms")).alias("improvement_pct")
    )


def latest_fix(fixes: DataFrame) -> DataFrame:
    """The tuning attempt with the highest id per statement."""
    return latest_per_key(fixes, ["query_log_id"], ["id"])


def _with_latest_fix(query_log: DataFrame, fixes: DataFrame, slow_only: bool) -> DataFrame:
    q = query_log.withColumn("speed_class", speed_class("duration_ms"))
    if slow_only:
        q = q.filter(F.col("speed_class").isin("SLOW", "CRITICAL"))
    f = latest_fix(fixes).select(
        F.col("query_log_id").alias("id"),
        F.col("id").alias("fix_id"),
        "duration_before_ms",
        "duration_after_ms",
        improvement_pct(F.col("duration_before_ms"), F.col("duration_after_ms")).alias("improvement_pct"),
        "index_applied",
    )
    return q.join(f, "id", "left")


def _slowest_first() -> list[Column]:
    return [F.desc("duration_ms"), F.desc("created_at"), F.desc("id")]
WITH_FIX_COLUMNS = [
    "id", "db_id", "duration_ms", "speed_class", "created_at", "fix_id", "duration_after_ms", "improvement_pct", "index_applied",
]


def slow_queries_with_fix(query_log: DataFrame, fixes: DataFrame, slow_only: bool = False, limit: int | None = None) -> DataFrame:
    """Each statement with its latest tuning attempt (or nulls), slowest first."""
    out = _with_latest_fix(query_log, fixes, slow_only).select(*WITH_FIX_COLUMNS).orderBy(*_slowest_first())
    return out.limit(limit) if limit is not None else out


def optimization_comparison(query_log: DataFrame, fixes: DataFrame, k: int = 8) -> DataFrame:
    """First k statements, slowest first, whose latest fix has both a before and an after time."""
    rows = _with_latest_fix(query_log, fixes, False).filter(
        F.col("duration_before_ms").isNotNull() & F.col("duration_after_ms").isNotNull()
    )
    best = rows.orderBy(*_slowest_first()).limit(k)
    return best.select(
        "id", F.col("duration_before_ms").alias("before_ms"), F.col("duration_after_ms").alias("after_ms"), "improvement_pct"
    )


JSON_TOKEN = re.compile(r'\s*([\[\]{},:]|"(?:[^"\\]|\\.)*"|[^\s\[\]{},:"]+)')


def _deep_json(text: str) -> object:
    """JSON of any depth, read with a list of open containers where the usual reader would recurse.
    Raises ValueError for other text."""
    open_ones: list[dict | list] = []
    at, want, key, top, end = 0, "value", None, None, len(text.rstrip())
    while at < end:
        found = JSON_TOKEN.match(text, at)
        if not found:
            raise ValueError(at)
        at, token = found.end(), found[1]
        holder = open_ones[-1] if open_ones else None
        closes = token == ("}" if isinstance(holder, dict) else "]") and holder is not None
        if closes and (want == "next" or want in ("key", "value") and not holder and key is None):
            open_ones.pop()
            key, want = None, "next"
        elif want == "next" and token == "," and open_ones:
            want = "key" if isinstance(holder, dict) else "value"
        elif want == "key" and token[0] == '"':
            key, want = json.loads(token), "colon"
        elif want == "colon" and token == ":":
            want = "value"
        elif want == "value" and token not in ("]", "}", ",", ":"):
            value = {} if token == "{" else [] if token == "[" else json.loads(token)
            if isinstance(holder, dict):
                holder[key] = value
            elif isinstance(holder, list):
                holder.append(value)
            else:
                top = value
            key, want = None, "next"
            if token in ("{", "["):
                open_ones.append(value)
                want = "key" if token == "{" else "value"
        else:
            raise ValueError(at)
    if open_ones or want != "next":
        raise ValueError(end)
    return top


def _first_index_name(plan_text: str | None) -> str | None:
    """Pre-order search of an EXPLAIN (FORMAT JSON) tree for the first non-empty 'Index Name'."""
    if plan_text is None:
        return None
    try:
        try:
            doc = json.loads(plan_text)
        except RecursionError:
            doc = _deep_json(plan_text)
    except (ValueError, TypeError):
        return None
    if isinstance(doc, list):
        doc = doc[0] if doc else None
    if not isinstance(doc, dict):
        return None
    root = doc.get("Plan")
    stack = [root]
    while stack:
        node = stack.pop()
        if not isinstance(node, dict):
            continue
        name = node.get("Index Name")
        if isinstance(name, str) and name:
            return name
        children = []
        for key in ("Plans", "InitPlan", "SubPlans"):
            value = node.get(key)
            if isinstance(value, list):
                children.extend(value)
        stack.extend(reversed(children))
    return None


@pandas_udf(T.StringType())
def first_index_name(plans: pd.Series) -> pd.Series:
    """Arrow-batched: plan trees have unbounded depth, which no built-in JSON path expresses."""
    return plans.map(_first_index_name)


def plan_first_index(query_log: DataFrame) -> DataFrame:
    return query_log.select("id", first_index_name(F.col("execution_plan")).alias("index_name"))


def plan_ms(plan: Column) -> Column:
    """[0].Plan.'Actual Total Time' when the plan is an array whose first element has it, else 0."""
    value = F.get_json_object(plan, "$[0].Plan['Actual Total Time']").try_cast("double")
    is_array = strip_blanks(plan).startswith("[")
    return F.coalesce(F.when(is_array, value), F.lit(0.0))


def plan_total_ms(query_log: DataFrame) -> DataFrame:
    p = plan_ms(F.col("execution_plan"))
    return query_log.select(
        "id", p.alias("plan_ms"), F.greatest(p, F.col("duration_ms").cast("double")).alias("reported_ms")
    )


# Statement prefixes that may be sampled, and texts of the monitor's own statements.
SAMPLED_PREFIXES = ["select ", "with ", "insert ", "update ", "delete "]
SELF_MONITORING = ["pg_stat_statements", "explain (format json)", "create extension ", "create table "]


def statement_stats(query_log: DataFrame) -> DataFrame:
    """Statistics per (db_id, source_queryid): latest text, calls, rows and mean time."""
    logged = query_log.filter(F.col("source_queryid").isNotNull())
    return logged.groupBy("db_id", "source_queryid").agg(
        F.max_by("query_text", "id").alias("query"),
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.coalesce(F.col("rows_returned"), F.lit(0))).alias("total_rows"),
        F.avg("duration_ms").alias("mean_ms"),
    )


def top_statements(stats: DataFrame, n: int = 40, min_ms: float = 0) -> DataFrame:
    """Per database the n eligible statements with the highest mean time."""
    q = F.lower(F.col("query"))
    eligible = (F.col("mean_ms") >= min_ms) & (F.length("query") < 8192)
    starts = F.lit(False)
    for p in SAMPLED_PREFIXES:
        starts = starts | q.startswith(p)
    for s in SELF_MONITORING:
        eligible = eligible & ~q.contains(s)
    w = Window.partitionBy("db_id").orderBy(F.desc("mean_ms"), F.asc("source_queryid"))
    ranked = stats.filter(eligible & starts).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return ranked.select(
        "db_id",
        "source_queryid",
        "query",
        F.col("calls").cast("bigint"),
        half_up("mean_ms", 3, "decimal(14,3)").alias("mean_ms"),
        F.when(F.col("calls") > 0, F.bround(F.col("total_rows").cast("decimal(38,6)") / F.col("calls"), 0)).cast("bigint").alias("rows_per_call"),
    )


def apply_optimizations(query_log: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply each statement's latest fix: flag it optimized, take the new duration, index and
    annotated text. Statements already optimized are refused and keep their values."""
    f = latest_fix(fixes).select(F.col("query_log_id").alias("id"), F.col("id").alias("_fix"), "duration_after_ms", "index_applied")
    j = query_log.join(f, "id", "left")
    has_fix = F.col("_fix").isNotNull()
    applied = has_fix & ~F.col("is_optimized")
    outcome = F.when(applied, "APPLIED").when(has_fix & F.col("is_optimized"), "REFUSED").otherwise("NONE")
    annotated = F.concat(F.lit("/* optimized with index "), F.coalesce(F.col("index_applied"), F.lit("")), F.lit(" */ "), F.col("query_text"))
    return j.select(
        "id",
        (F.col("is_optimized") | applied).alias("is_optimized"),
        F.when(applied, F.col("duration_after_ms")).otherwise(F.col("duration_ms")).cast("decimal(14,3)").alias("duration_ms"),
        F.when(applied, F.col("index_applied")).alias("index_used"),
        F.when(applied, annotated).otherwise(F.col("optimized_query_text")).alias("optimized_query_text"),
        outcome.alias("outcome"),
    )


def enriched_statements(query_log: DataFrame) -> DataFrame:
    """The analyzer's enriched log: class, index used, reported time, explainability, preview."""
    p = plan_ms(F.col("execution_plan"))
    return query_log.select(
        "id",
        "db_id",
        speed_class("duration_ms").alias("speed_class"),
        first_index_name(F.col("execution_plan")).alias("index_name"),
        F.greatest(p, F.col("duration_ms").cast("double")).alias("reported_ms"),
        F.coalesce(is_explainable(F.col("query_text")), F.lit(False)).alias("explainable"),
        F.substring("query_text", 1, 200).alias("preview"),
    )


def tuning_followup(query_fixes: DataFrame, query_log: DataFrame, days: int = 7) -> DataFrame:
    """Per tuning attempt the runs of its statement and their mean duration in the ``days`` before and after.

    Running totals over each statement's runs are read off at the three edges of an attempt's two periods,
    so runs and attempts are never paired. Totals are kept per statement and day, so that a busy statement
    spreads over many tasks.
    """
    statement = ["db_id", "source_queryid"]
    log = query_log.filter("source_queryid is not null")
    runs = log.select(*statement, F.col("created_at").alias("at"), F.lit(1).alias("n"), F.col("duration_ms").alias("ms"))
    attempts = query_fixes.select(F.col("id").alias("fix_id"), F.col("query_log_id").alias("id"), "created_at")
    edges = attempts.join(log.select("id", *statement), "id").select(
        *statement, "fix_id", F.explode(F.array(F.lit(-days), F.lit(0), F.lit(days))).alias("edge"), "created_at"
    )
    edges = edges.withColumn("at", F.col("created_at") + F.make_dt_interval("edge")).drop("created_at")
    timeline = runs.unionByName(edges, allowMissingColumns=True).withColumn("day", day_bucket("at"))
    # An edge comes before the runs of its own instant.
    within = Window.partitionBy(*statement, "day").orderBy("at", F.col("n").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*statement).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = timeline.groupBy(*statement, "day").agg(F.sum("n").alias("n"), F.sum("ms").alias("ms"))
    by_day = by_day.select(*statement, "day", F.sum("n").over(earlier).alias("n_earlier"), F.sum("ms").over(earlier).alias("ms_earlier"))
    totals = timeline.withColumns({"n_day": F.sum("n").over(within), "ms_day": F.sum("ms").over(within)}).filter("fix_id is not null")
    totals = totals.join(by_day, [*statement, "day"])

    def total(of: str, edge: int):
        both = F.coalesce(f"{of}_day", F.lit(0)) + F.coalesce(f"{of}_earlier", F.lit(0))
        return F.max(F.when(F.col("edge") == edge, both))

    periods = totals.groupBy("fix_id").agg(
        (total("n", 0) - total("n", -days)).alias("runs_before"), (total("n", days) - total("n", 0)).alias("runs_after"),
        (total("ms", 0) - total("ms", -days)).cast("double").alias("before"), (total("ms", days) - total("ms", 0)).cast("double").alias("after"),
    )
    followed = attempts.join(periods, "fix_id", "left").select(
        "fix_id", F.col("id").alias("query_log_id"),
        F.coalesce("runs_before", F.lit(0)).cast("bigint").alias("runs_before"), F.coalesce("runs_after", F.lit(0)).cast("bigint").alias("runs_after"),
        F.try_divide("before", "runs_before").alias("mean_before_ms"), F.try_divide("after", "runs_after").alias("mean_after_ms"),
    )
    return followed.withColumn("gain_pct", F.try_divide(100 * (F.col("mean_before_ms") - F.col("mean_after_ms")), F.col("mean_before_ms")))
