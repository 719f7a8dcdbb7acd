"""Synthetic data generators as Spark jobs. Every value is a pure function of (seed, row number),
computed with a 64-bit hash of both, so the output does not depend on partitioning or task retries
(``rand(seed)`` would). Each generator is sized by the rows of a seed table, numbered
1..n without gaps, so its work grows with that table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.functions.timefns import ts_lit

# Default catalogue of the sales generator: name, category and list price of ten products.
PRODUCTS = [(f"Producto-{i}", f"Categoria-{(i - 1) % 4 + 1}", 150.0 * i) for i in range(1, 11)]
FIRST_SALE_DAY = dt.date(2025, 1, 1)
SALE_DAYS = 501
# How loans are paid out and paid back.
PAYOUTS = ["ACCOUNT", "COUNTER"]
PAYMENTS = ["ACCOUNT", "COUNTER", "DEBIT"]


def numbered(seed_table: DataFrame) -> DataFrame:
    """1..n, as many numbers as the seed table has rows, as ``n``."""
    return seed_table.sparkSession.range(1, seed_table.count() + 1).withColumnRenamed("id", "n")


def draw(seed: int, salt: str, modulus: int) -> Column:
    """A value in [0, modulus) drawn from (seed, salt, n)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("n")), F.lit(modulus))


def _pick(values: list, idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx + 1).cast("int"))


def generate_sales(seed_table: DataFrame, seed: int = 42, json_ratio: float = 0.10, xml_ratio: float = 0.05, products: list[tuple[str, str, float]] | None = None) -> DataFrame:
    """Sales with disjoint id ranges per feed: ``n`` shop rows, then json_ratio x n web rows and
    xml_ratio x n fleet rows, each with product, quantity 1-8, price 85-120% of list, 501 days. ``products`` lists (name, category, list price)."""
    catalogue = products or PRODUCTS
    base = numbered(seed_table)
    total = base.agg(F.count(F.lit(1)).alias("_total"))
    n_json = (F.col("_total") * F.lit(json_ratio)).cast("bigint")
    n_xml = (F.col("_total") * F.lit(xml_ratio)).cast("bigint")
    shop = base.select("n", F.lit("csv").alias("feed"))
    extra = base.crossJoin(F.broadcast(total)).select(
        "n",
        F.when(F.col("n") <= n_json, F.lit("json")).when(F.col("n") <= n_json + n_xml, F.lit("xml")).alias("feed"),
        "_total",
    ).filter(F.col("feed").isNotNull())
    extra = extra.select((F.col("n") + F.col("_total")).alias("n"), "feed")
    rows = shop.unionByName(extra)
    prod = draw(seed, "product", len(catalogue))
    products = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(c).alias("c"), F.lit(float(v)).alias("v")) for p, c, v in catalogue])
    chosen = F.element_at(products, (prod + 1).cast("int"))
    qty = (draw(seed, "qty", 8) + 1).cast("int")
    price = F.round(chosen["v"] * (F.lit(0.85) + draw(seed, "price", 3501) / F.lit(10000.0)), 2)
    return rows.select(
        F.col("n").alias("id_venta"),
        "feed",
        F.date_add(F.lit(FIRST_SALE_DAY), draw(seed, "day", SALE_DAYS).cast("int")).alias("fecha"),
        (draw(seed, "customer", 120000) + 1).alias("id_cliente"),
        F.concat(F.lit("Pais-"), (draw(seed, "country", 5) + 1).cast("string")).alias("pais"),
        F.concat(F.lit("Sucursal-"), (draw(seed, "branch", 30) + 1).cast("string")).alias("sucursal"),
        chosen["p"].alias("producto"),
        chosen["c"].alias("categoria"),
        qty.alias("cantidad"),
        price.alias("precio_unitario"),
        F.concat(F.lit("Canal-"), (draw(seed, "channel", 4) + 1).cast("string")).alias("canal"),
        F.concat(F.lit("Pago-"), (draw(seed, "payment", 4) + 1).cast("string")).alias("metodo_pago"),
        F.round(qty * price, 2).alias("monto"),
    )


def generate_lab_sales(seed_table: DataFrame, seed: int = 42) -> DataFrame:
    """Lab sales: ids 1..n, customers 1-119,999, amounts 50.00-5,050.00."""
    return numbered(seed_table).select(
        F.col("n").alias("id_venta"),
        (draw(seed, "customer", 119999) + 1).cast("int").alias("id_cliente"),
        (F.lit(50) + draw(seed, "amount", 500001) / F.lit(100)).cast("decimal(10,2)").alias("monto"),
    )


def generate_skewed_orders(seed_table: DataFrame, seed: int = 42, hot_key: int = 4242, hot_share: float = 0.05) -> DataFrame:
    """Orders where the first ``hot_share`` of rows are OPEN orders of ``hot_key``; the rest have
    customers spread over 1-50,000 and are 72% OPEN."""
    base = numbered(seed_table)
    total = base.agg(F.count(F.lit(1)).alias("_total"))
    hot = F.col("n") <= F.col("_total") * F.lit(hot_share)
    open_rest = draw(seed, "status", 100) < 72
    return base.crossJoin(F.broadcast(total)).select(
        F.col("n").alias("id"),
        F.when(hot, F.lit(hot_key)).otherwise(draw(seed, "customer", 50000) + 1).cast("int").alias("customer_id"),
        (F.lit(5) + draw(seed, "amount", 99500) / F.lit(100)).cast("decimal(12,2)").alias("amount"),
        F.when(hot | open_rest, F.lit("OPEN")).otherwise(F.lit("CLOSED")).alias("status"),
        (ts_lit(dt.datetime(2026, 1, 1)) - F.make_dt_interval(F.lit(0), F.lit(0), draw(seed, "age", 525600).cast("int"))).alias("created_at"),
    )


def generate_loan_book(seed_table: DataFrame, seed: int = 42, requests_per_user: int = 2, paybacks_per_loan: int = 3) -> dict[str, DataFrame]:
    """Five consistent tables: users (one per seed-table row), loan requests (round-robin over
    users), loans for the 75% of requests that are approved, one disbursal per loan and paybacks
    per loan. Keys come from modular arithmetic, so every reference resolves."""
    users = numbered(seed_table)
    n_users = users.agg(F.count(F.lit(1)).alias("_u"))
    user = users.select(
        F.concat(F.lit("U"), F.col("n").cast("string")).alias("user_id"),
        F.concat(F.lit("user"), F.col("n").cast("string"), F.lit("@example.test")).alias("email"),
        F.concat(F.lit("Pais-"), (draw(seed, "country", 5) + 1).cast("string")).alias("country"),
        F.col("n"),
    )
    req_n = users.crossJoin(F.broadcast(n_users)).select(
        F.explode(F.sequence((F.col("n") - 1) * requests_per_user + 1, F.col("n") * requests_per_user)).alias("n"), "_u"
    )
    requests = req_n.select(
        F.concat(F.lit("R"), F.col("n").cast("string")).alias("loan_request_id"),
        F.concat(F.lit("U"), (F.pmod(F.col("n") - 1, F.col("_u")) + 1).cast("string")).alias("user_id"),
        (F.lit(500) + draw(seed, "req_amount", 95001)).cast("decimal(18,2)").alias("amount"),
        (F.lit(6) + draw(seed, "term", 4) * 6).cast("int").alias("term_months"),
        F.when(F.pmod(F.col("n"), F.lit(4)) == 0, F.lit("REJECTED")).otherwise(F.lit("APPROVED")).alias("status"),
        _pick(PAYOUTS, draw(seed, "payout", len(PAYOUTS))).alias("disbursal_method"),
        F.date_add(F.lit(FIRST_SALE_DAY), draw(seed, "requested", SALE_DAYS).cast("int")).alias("requested_on"),
        F.col("n"),
    )
    loans = requests.filter(F.col("status") == "APPROVED").select(
        F.concat(F.lit("L"), F.col("n").cast("string")).alias("loan_id"),
        "loan_request_id",
        "user_id",
        "amount",
        (F.lit(0.05) + draw(seed, "rate", 2000) / F.lit(100000.0)).cast("decimal(9,6)").alias("interest_rate"),
        F.col("term_months").alias("installments"),
        "disbursal_method",
        F.lit("ACTIVE").alias("status"),
        F.date_add("requested_on", (draw(seed, "decided", 5) + 1).cast("int")).alias("granted_on"),
        F.col("n"),
    )
    disbursals = loans.select(
        F.concat(F.lit("D"), F.col("n").cast("string")).alias("disbursal_id"), "loan_id", "amount", F.lit("DONE").alias("status"),
        F.date_add("granted_on", 1).alias("disbursed_on"),
    )
    paybacks = loans.select(
        "loan_id", "user_id", "amount", "granted_on", F.explode(F.sequence(F.lit(1), F.lit(paybacks_per_loan))).alias("k"), "n"
    ).select(
        F.concat(F.lit("P"), F.col("n").cast("string"), F.lit("-"), F.col("k").cast("string")).alias("payback_id"),
        "loan_id",
        "user_id",
        (F.col("amount") / F.lit(paybacks_per_loan)).cast("decimal(18,2)").alias("amount"),
        F.lit("GTQ").alias("currency"),
        F.add_months("granted_on", F.col("k")).alias("paid_on"),
        F.concat_ws("-", F.lit("PAGO"), "n", "k").alias("reference"),
        _pick(PAYMENTS, F.pmod(F.xxhash64(F.lit(seed), "n", "k"), F.lit(len(PAYMENTS)))).alias("payback_type"),
    )
    return {
        "user_state": user.drop("n"),
        "loan_request": requests.drop("n"),
        "loan": loans.drop("n"),
        "disbursal": disbursals,
        "payback": paybacks,
    }


def generate_telemetry(databases: DataFrame, as_of: dt.datetime, seed: int = 42) -> dict[str, DataFrame]:
    """Demo telemetry per database: two-hourly metric samples for the 7 days up to ``as_of``, 500
    transactions that start whole hours before it, over 14 days, and 12 slow statements of
    600 + 180 g ms (g = 1..12)."""
    dbs = databases.select(F.col("id").alias("db_id"))
    end = ts_lit(as_of)
    metrics = dbs.select("db_id", F.explode(F.sequence(F.lit(0), F.lit(83))).alias("k")).select(
        "db_id",
        (end - F.make_dt_interval(F.lit(0), F.col("k") * 2)).alias("capture_time"),
        F.round(F.lit(10) + F.pmod(F.xxhash64(F.lit(seed), "db_id", "k"), F.lit(8000)) / F.lit(100.0), 2).cast("decimal(5,2)").alias("cpu_pct"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "db_id", "k"), F.lit(120)).alias("connections"),
    )
    # The other measures follow from load and connections, as on a real server.
    metrics = metrics.withColumns({
        "memory_pct": (F.lit(20) + F.col("cpu_pct") * F.lit(0.8)).cast("decimal(5,2)"),
        "locks": F.floor(F.col("connections") / 4),
        "deadlocks": F.when(F.col("connections") > 114, F.lit(1)).otherwise(F.lit(0)),
        "disk_usage_mb": (F.lit(200) + F.col("connections") * F.lit(0.5)).cast("decimal(14,2)"),
        "health_grade": F.when(F.col("cpu_pct") > 85, F.lit("CRITICAL")).when(F.col("cpu_pct") > 70, F.lit("WARNING")).otherwise(F.lit("HEALTHY")),
    })
    ops = ["INSERT", "UPDATE", "DELETE", "SELECT"]
    locks = ["SHARED", "EXCLUSIVE", "DEADLOCK", "TIMEOUT"]
    tx = dbs.select("db_id", F.explode(F.sequence(F.lit(1), F.lit(500))).alias("k")).select(
        "db_id",
        (end - F.make_dt_interval(F.lit(0), F.pmod(F.xxhash64(F.lit(seed), "db_id", "k"), F.lit(14 * 24)).cast("int"))).alias("inicio"),
        _pick(ops, F.pmod(F.xxhash64(F.lit(seed + 2), "db_id", "k"), F.lit(4))).alias("operacion"),
        _pick(locks, F.pmod(F.xxhash64(F.lit(seed + 3), "db_id", "k"), F.lit(4))).alias("lock_type"),
        F.pmod(F.xxhash64(F.lit(seed + 4), "db_id", "k"), F.lit(3000)).cast("int").alias("wait_time"),
        F.concat(F.lit("session-"), F.col("k").cast("string")).alias("session"),
    ).withColumn("fin", F.col("inicio") + F.make_dt_interval(secs=F.col("wait_time") / F.lit(1000) + F.lit(0.05)))
    slow = dbs.select("db_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("g")).select(
        "db_id", (F.lit(600) + F.col("g") * 180).cast("decimal(14,3)").alias("duration_ms"),
        F.concat(F.lit("SELECT * FROM demo_slow_"), F.col("g").cast("string")).alias("query_text"),
        (F.col("g") * 25).cast("bigint").alias("rows_returned"),
        F.when(F.col("g") > 4, F.concat(F.lit("ix_demo_slow_"), F.col("g").cast("string"))).alias("index_used"),
        F.to_json(F.struct(F.when(F.col("g") > 4, F.lit("Index Scan")).otherwise(F.lit("Seq Scan")).alias("Node Type"))).alias("execution_plan"),
    )
    return {"db_metrics": metrics, "tx_log": tx, "query_log": slow}
