"""Business analysis over silver sales: best customers, largest sales, Pareto concentration."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions import half_up, pct
from lakeops.operators.ordering import descending_running_total, rank_rows, top_k
from lakeops.session import cut_lineage

MONEY = "decimal(18,2)"


def _customers(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("id_cliente").isNotNull()).groupBy("id_cliente")


def top_customer(silver: DataFrame) -> DataFrame:
    """The customer with the largest total purchases; ties to the smaller id."""
    totals = _customers(silver).agg(F.sum("total_venta").cast(MONEY).alias("total_compra"))
    return top_k(totals, 1, [F.desc("total_compra"), F.asc("id_cliente")])


def top_spenders_sql(spark: SparkSession, silver: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest summed sale amount, written as SQL over a temporary view."""
    silver.createOrReplaceTempView("ventas_silver")
    return spark.sql(
        f"""
        SELECT id_cliente,
               CAST(SUM(total_venta) AS DECIMAL(18,2)) AS total_monto,
               COUNT(*) AS compras
        FROM ventas_silver
        WHERE id_cliente IS NOT NULL
        GROUP BY id_cliente
        ORDER BY total_monto DESC, id_cliente ASC
        LIMIT {int(k)}
        """
    )


def _avg_ticket_ranked(silver: DataFrame, k: int) -> DataFrame:
    stats = _customers(silver).agg(F.sum("total_venta").alias("_sum"), F.count(F.lit(1)).alias("num_transacciones"))
    ranked = stats.select(
        "id_cliente",
        "num_transacciones",
        (F.col("_sum").cast("decimal(38,2)") / F.col("num_transacciones")).alias("_avg"),
        (F.col("_sum").cast("double") / F.col("num_transacciones")).alias("_avg_d"),
    )
    best = top_k(ranked, k, [F.desc("_avg"), F.desc("_avg_d"), F.asc("id_cliente")])
    return best.select("id_cliente", half_up("_avg", 2, MONEY).alias("promedio_venta"), "num_transacciones", "_avg", "_avg_d")


def customer_avg_ticket(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest average ticket (ranked unrounded), with purchase counts."""
    return (
        _avg_ticket_ranked(silver, k)
        .orderBy(F.desc("_avg"), F.desc("_avg_d"), F.asc("id_cliente"))
        .select("id_cliente", "promedio_venta", "num_transacciones")
    )


def top_sales(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k largest single sales; ties by sale id."""
    cols = ["id_venta", "id_cliente", "producto", "total_venta", "fecha"]
    return top_k(silver.select(*cols).filter(F.col("total_venta").isNotNull()), k, [F.desc("total_venta"), F.asc("id_venta")])


def _customer_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("id_cliente").agg(F.sum("total_venta").alias("_exact"))


def _curve(totals: DataFrame) -> DataFrame:
    """Running revenue over customer totals plus the silver revenue, which is the sum of the exact
    customer totals. The totals feed several branches (value buckets, offsets, revenue), so they
    are materialized once in the checkpoint folder instead of re-deriving silver per branch."""
    totals = cut_lineage(totals)
    rounded = totals.select("id_cliente", half_up("_exact", 2, MONEY).alias("total_cliente"))
    running = descending_running_total(rounded, "total_cliente", "_acc")
    revenue = totals.agg(F.sum("_exact").alias("_revenue"))
    return running.crossJoin(F.broadcast(revenue))


def pareto_curve(silver: DataFrame) -> DataFrame:
    """Every customer (null id included) by revenue descending, with the running revenue of all
    customers whose total is >= its own (ties share one value) and that value's share of revenue."""
    share = F.try_divide(F.col("_acc") * F.lit(100), F.col("_revenue"))
    return _curve(_customer_totals(silver)).select(
        "id_cliente",
        "total_cliente",
        F.col("_acc").cast("decimal(20,2)").alias("acumulado"),
        half_up(share, 2, "decimal(8,2)").alias("pct_acumulado"),
    )


def pareto_count(silver: DataFrame, share: float = 0.80) -> DataFrame:
    """How many top customers make up ``share`` of revenue: max(1, 1 + customers whose running
    revenue is below share x revenue), with the revenue and the number of customers."""
    limit = F.lit(Decimal(str(share))) * F.col("_revenue")
    counted = _curve(_customer_totals(silver)).agg(
        F.count_if(F.col("_acc") < limit).alias("_below"),
        F.count(F.lit(1)).alias("total_clientes"),
        F.first("_revenue").alias("_revenue"),
    )
    return counted.select(
        F.greatest(F.lit(1), F.col("_below") + 1).cast("bigint").alias("clientes"),
        half_up(F.coalesce(F.col("_revenue"), F.lit(0)), 2, MONEY).alias("ingresos_totales"),
        F.col("total_clientes").cast("bigint"),
    )


def business_analysis_report(silver: DataFrame, k: int = 10, share: float = 0.80) -> DataFrame:
    """One table of findings: top customer, top k sales, top k average tickets, Pareto count."""
    value = "decimal(20,2)"
    sections = [
        rank_rows(top_customer(silver), [F.desc("total_compra"), F.asc("id_cliente")]).select(
            F.lit("top_customer").alias("seccion"), "rango", F.col("id_cliente").alias("item"), F.col("total_compra").cast(value).alias("valor")
        ),
        rank_rows(top_sales(silver, k), [F.desc("total_venta"), F.asc("id_venta")]).select(
            F.lit("top_sales").alias("seccion"), "rango", F.col("id_venta").alias("item"), F.col("total_venta").cast(value).alias("valor")
        ),
        rank_rows(_avg_ticket_ranked(silver, k), [F.desc("_avg"), F.desc("_avg_d"), F.asc("id_cliente")]).select(
            F.lit("avg_ticket").alias("seccion"), "rango", F.col("id_cliente").alias("item"), F.col("promedio_venta").cast(value).alias("valor")
        ),
        pareto_count(silver, share).select(
            F.lit("pareto").alias("seccion"), F.lit(1).alias("rango"), F.lit(None).cast("bigint").alias("item"), F.col("clientes").cast(value).alias("valor")
        ),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def customer_cohorts(silver: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase: how many bought again, and for how much, in
    each later month. Purchases are first summed per customer and month, so the windows see at most one row
    a month of any customer, however much one buys."""
    month = (F.year("fecha") * 12 + F.month("fecha") - 1).alias("_month")
    monthly = silver.filter(F.col("id_cliente").isNotNull()).groupBy("id_cliente", month).agg(F.sum("total_venta").alias("_spent"))
    first = F.min("_month").over(Window.partitionBy("id_cliente"))
    cohorts = monthly.withColumn("_first", first).groupBy("_first", (F.col("_month") - F.col("_first")).alias("meses")).agg(
        F.count(F.lit(1)).alias("clientes"), F.coalesce(F.sum("_spent"), F.lit(0)).cast(MONEY).alias("ingresos")
    )
    members = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("_first"))
    return cohorts.withColumn("_members", members).select(
        F.make_date(F.floor(F.col("_first") / 12).cast("int"), F.col("_first") % 12 + 1, F.lit(1)).alias("cohorte"),
        "meses", "clientes", "ingresos", pct("clientes", "_members").alias("retencion_pct"),
    )
