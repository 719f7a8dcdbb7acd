"""Gold marts over silver sales. Money is summed exactly in decimal and rounded half-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.functions import half_up
from lakeops.operators.ordering import top_k

MONEY = "decimal(18,2)"


def _revenue():
    return F.sum("total_venta").cast(MONEY)


def _mean_ticket(total_col: str = "total_venta"):
    return half_up(F.try_divide(F.sum(total_col), F.count(F.lit(1))), 2, MONEY)


def sales_by_category(silver: DataFrame) -> DataFrame:
    """Per category: number of sales, revenue and average ticket; by revenue descending."""
    return (
        silver.groupBy("categoria")
        .agg(
            F.count(F.lit(1)).alias("cantidad_ventas"),
            _revenue().alias("total_vendido"),
            _mean_ticket().alias("ticket_promedio"),
        )
        .orderBy(F.desc("total_vendido"), F.asc("categoria"))
    )


def sales_by_country(silver: DataFrame) -> DataFrame:
    """Per country: number of sales and revenue; by revenue descending."""
    return (
        silver.groupBy("pais")
        .agg(F.count(F.lit(1)).alias("cantidad_ventas"), _revenue().alias("total_vendido"))
        .orderBy(F.desc("total_vendido"), F.asc("pais"))
    )


def sales_by_month(silver: DataFrame) -> DataFrame:
    """Revenue per (year, month) that has sales, chronological."""
    return silver.groupBy("anio", "mes").agg(_revenue().alias("total_vendido")).orderBy("anio", "mes")


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k (product, category) pairs with the highest revenue, with units sold."""
    grouped = silver.groupBy("producto", "categoria").agg(
        F.sum("cantidad").cast("bigint").alias("unidades_vendidas"), _revenue().alias("total_vendido")
    )
    return top_k(grouped, k, [F.desc("total_vendido"), F.asc("producto"), F.asc("categoria")])


def sales_kpis(silver: DataFrame) -> DataFrame:
    """One row: sales, revenue, average ticket, exact distinct customers and products."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_transacciones"),
        _revenue().alias("ingresos_totales"),
        _mean_ticket().alias("ticket_promedio"),
        F.count_distinct("id_cliente").alias("clientes_unicos"),
        F.count_distinct("producto").alias("productos_unicos"),
    )


def sales_by_channel(silver: DataFrame) -> DataFrame:
    """Per sales channel and payment method: sales, revenue and average ticket (the fleet feed
    has neither, so its sales form the null group)."""
    return (
        silver.groupBy("canal", "metodo_pago")
        .agg(
            F.count(F.lit(1)).alias("cantidad_ventas"),
            _revenue().alias("total_vendido"),
            _mean_ticket().alias("ticket_promedio"),
        )
        .orderBy(F.desc("total_vendido"), F.asc("canal"), F.asc("metodo_pago"))
    )


MART_BUILDERS = {
    "ventas_por_categoria": (sales_by_category, "total_vendido"),
    "ventas_por_pais": (sales_by_country, "total_vendido"),
    "ventas_por_mes": (sales_by_month, "total_vendido"),
    "top_productos": (top_products, "total_vendido"),
    "kpis_generales": (sales_kpis, "ingresos_totales"),
}
