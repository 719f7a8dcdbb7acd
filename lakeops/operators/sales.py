"""Silver sales: normalize the three feeds, union, de-duplicate, standardize and filter.

The survivor of a repeated sale id is chosen *before* validity is checked, so an invalid copy can
displace a valid one; the order of steps is therefore part of the semantics and is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions import parse_iso_date, title_case, to_double, to_long, to_truncated_int
from lakeops.sources.feeds import parse_fleet_xml, parse_web_lines

SALE_COLUMNS = [
    "fuente",
    "id_venta",
    "fecha",
    "id_cliente",
    "pais",
    "sucursal",
    "producto",
    "categoria",
    "cantidad",
    "precio_unitario",
    "canal",
    "metodo_pago",
]
SALE_TYPES = {
    "fuente": "string",
    "id_venta": "bigint",
    "fecha": "date",
    "id_cliente": "bigint",
    "pais": "string",
    "sucursal": "string",
    "producto": "string",
    "categoria": "string",
    "cantidad": "int",
    "precio_unitario": "double",
    "canal": "string",
    "metodo_pago": "string",
}
SILVER_COLUMNS = SALE_COLUMNS + ["total_venta", "anio", "mes"]

# Precedence of the feeds when one sale id arrives more than once.
SOURCE_RANK = {"csv": 0, "json": 1, "xml": 2}


def _typed_sale(fuente: str, present: dict[str, Column]) -> list[Column]:
    out = []
    for name in SALE_COLUMNS:
        if name == "fuente":
            out.append(F.lit(fuente).alias(name))
        elif name in present:
            out.append(present[name].cast(SALE_TYPES[name]).alias(name))
    return out


def _common(df: DataFrame) -> dict[str, Column]:
    return {
        "id_venta": to_long(F.col("id_venta")),
        "fecha": parse_iso_date(F.col("fecha")),
        "id_cliente": to_long(F.col("id_cliente")),
        "pais": F.col("pais"),
        "producto": F.col("producto"),
        "categoria": F.col("categoria"),
        "cantidad": to_truncated_int(F.col("cantidad"), "int"),
        "precio_unitario": to_double(F.col("precio_unitario")),
    }


def normalize_pos(pos_feed: DataFrame, *extra: Column) -> DataFrame:
    """Shop rows in the common sale shape (fuente 'csv') and ``extra`` columns; all rows kept."""
    cols = _common(pos_feed)
    cols.update(sucursal=F.col("sucursal"), canal=F.col("canal"), metodo_pago=F.col("metodo_pago"))
    return pos_feed.select(*_typed_sale("csv", cols), *extra)


def normalize_web(web_lines: DataFrame, *extra: Column) -> DataFrame:
    """Parsed web lines (output of ``parse_web_lines`` with ``keep_text``) in the sale shape, without ``sucursal``."""
    cols = _common(web_lines)
    cols.update(canal=F.col("canal"), metodo_pago=F.col("metodo_pago"))
    if "text_cantidad" in web_lines.columns:
        cols.update(cantidad=to_truncated_int(F.col("text_cantidad"), "int"))
    return web_lines.filter(F.col("parsed")).select(*_typed_sale("json", cols), *extra)


def normalize_fleet(fleet_rows: DataFrame, *extra: Column) -> DataFrame:
    """Parsed fleet elements (output of ``parse_fleet_xml`` with ``keep_text``) in the sale shape;
    numbers follow the common rules on the element text. The fleet feed has no branch, channel
    or payment method."""
    cols = _common(fleet_rows)
    if "text_cantidad" in fleet_rows.columns:
        cols.update(
            id_venta=to_long(F.col("text_id_venta")),
            id_cliente=to_long(F.col("text_id_cliente")),
            cantidad=to_truncated_int(F.col("text_cantidad"), "int"),
            precio_unitario=to_double(F.col("text_precio_unitario")),
        )
    return fleet_rows.filter(F.col("parsed")).select(*_typed_sale("xml", cols), *extra)


def union_sources(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a feed is null for its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*[F.col(c).cast(SALE_TYPES[c]).alias(c) for c in SALE_COLUMNS])


def normalized_feeds(pos_feed: DataFrame, web_feed: DataFrame, fleet_feed: DataFrame) -> list[DataFrame]:
    return [
        normalize_pos(pos_feed),
        normalize_web(parse_web_lines(web_feed, keep_text=True)),
        normalize_fleet(parse_fleet_xml(fleet_feed, keep_text=True)),
    ]


def normalize_source(pos_feed: DataFrame, web_feed: DataFrame, fleet_feed: DataFrame) -> DataFrame:
    """All parsed records of the three feeds in the 12-column sale shape, each with its source tag."""
    return union_sources(*normalized_feeds(pos_feed, web_feed, fleet_feed))


def _source_rank() -> Column:
    rank = F.create_map(*[x for k, v in SOURCE_RANK.items() for x in (F.lit(k), F.lit(v))])[F.col("fuente")]
    return F.coalesce(rank, F.lit(len(SOURCE_RANK)))


def preferred_copy() -> Column:
    """A struct that is smallest for the copy of a sale id that survives. It holds every column of the copy
    but ``id_venta`` once, since it is what is shuffled."""
    order_fields: list[Column] = [_source_rank().alias("k_src")]
    for i, name in enumerate(SALE_COLUMNS[2:]):
        order_fields.append(F.col(name).isNull().alias(f"k_null{i}"))
        order_fields.append(F.col(name))
    return F.struct(*order_fields, "fuente")


def copied_sale(copy: str) -> list[Column]:
    """The sale columns of a ``preferred_copy`` that stands beside its ``id_venta``."""
    return [F.col(c if c == "id_venta" else f"{copy}.{c}").alias(c) for c in SALE_COLUMNS]


def dedup_sales(sales: DataFrame, **over_copies: Column) -> DataFrame:
    """One row per non-null ``id_venta``. Survivor: csv, then json, then xml; within a feed the row
    that is smallest in the remaining columns (column order, ascending, nulls last). ``over_copies``
    names aggregates over all copies of a sale id that are kept beside the survivor.

    Implemented as an aggregation of a struct key, so Spark combines map-side before the shuffle and
    a sale id repeated in a large share of the rows does not overload one task.
    """
    return (
        sales.filter(F.col("id_venta").isNotNull())
        .groupBy("id_venta")
        .agg(F.min(preferred_copy()).alias("best"), *[c.alias(name) for name, c in over_copies.items()])
        .select(*copied_sale("best"), *over_copies)
    )


def standardize_sales(sales: DataFrame, *extra: str) -> DataFrame:
    """Trim and title-case country and category, trim branch and product, add the sale total
    (half-up to cents, exact decimal arithmetic), year and month. No row is removed; ``extra``
    columns are kept as they are."""
    quantity = F.col("cantidad").cast("decimal(12,0)")
    price = F.col("precio_unitario").try_cast("decimal(24,6)")
    total = F.round(quantity * price, 2).try_cast("decimal(18,2)")
    return sales.select(
        "fuente",
        "id_venta",
        "fecha",
        "id_cliente",
        title_case("pais").alias("pais"),
        F.trim("sucursal").alias("sucursal"),
        F.trim("producto").alias("producto"),
        title_case("categoria").alias("categoria"),
        "cantidad",
        "precio_unitario",
        "canal",
        "metodo_pago",
        total.alias("total_venta"),
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes"),
        *extra,
    )


def is_valid_sale(max_qty: int | None = None) -> Column:
    """A date, a positive quantity and a positive price (and quantity <= max_qty when given); false
    where a tested column is null."""
    cond = F.col("fecha").isNotNull() & (F.col("cantidad") > 0) & (F.col("precio_unitario") > 0)
    if max_qty is not None:
        cond = cond & (F.col("cantidad") <= max_qty)
    return F.coalesce(cond, F.lit(False))


def quality_filter(sales: DataFrame, max_qty: int | None = None) -> DataFrame:
    """Keep the valid sales."""
    return sales.filter(is_valid_sale(max_qty))


def silver_sales(pos_feed: DataFrame, web_feed: DataFrame, fleet_feed: DataFrame) -> DataFrame:
    """The clean silver sales table: normalize, union, de-duplicate, standardize, filter."""
    return quality_filter(standardize_sales(dedup_sales(normalize_source(pos_feed, web_feed, fleet_feed))))


def rows_by_source(silver: DataFrame) -> DataFrame:
    """Surviving silver rows per source feed."""
    return silver.groupBy("fuente").agg(F.count(F.lit(1)).alias("filas"))


def month_close_restatement(pos_feed: DataFrame, web_feed: DataFrame, fleet_feed: DataFrame) -> DataFrame:
    """Sales and revenue of each month as known when it closed (at the start of the next one, UTC) and today.

    A row was its sale's survivor at the close if it had landed by then and no copy that precedes it in the
    order of ``dedup_sales`` had. One window over each sale's copies tells this for all months at once.
    Fleet rows carry no landing time and count as there from the start.
    """
    landed = normalize_pos(pos_feed, F.unix_micros("loaded_at").alias("landed")).unionByName(
        normalize_web(parse_web_lines(web_feed, keep_text=True), F.unix_micros("received_at").alias("landed")), allowMissingColumns=True
    ).unionByName(normalize_fleet(parse_fleet_xml(fleet_feed, keep_text=True), F.lit(-(2**62)).alias("landed")), allowMissingColumns=True)
    order = [_source_rank(), *[F.col(c).asc_nulls_last() for c in SALE_COLUMNS[2:]], F.col("landed")]
    copies = Window.partitionBy("id_venta").orderBy(*order)
    close = F.unix_date(F.add_months(F.trunc("fecha", "month"), 1)) * F.lit(86_400_000_000)
    preceding = F.min("landed").over(copies.rowsBetween(Window.unboundedPreceding, -1))
    judged = landed.filter("id_venta is not null").withColumns({"preceding": preceding, "now": F.row_number().over(copies) == 1}).withColumn(
        "then", (F.col("landed") < close) & F.coalesce(F.col("preceding") >= close, F.lit(True))
    )
    sold = quality_filter(standardize_sales(judged.filter("now or then"), "now", "then"))
    zero = F.lit(0).cast("decimal(18,2)")

    def total(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(side), F.col("total_venta"))).cast("decimal(18,2)"), zero)

    return sold.groupBy("anio", "mes").agg(
        F.count_if("then").alias("ventas_cierre"), F.count_if("now").alias("ventas_actual"),
        total("then").alias("total_cierre"), total("now").alias("total_actual"),
    ).withColumn("diferencia", (F.col("total_actual") - F.col("total_cierre")).cast("decimal(18,2)"))


REFUND_EVENT = "reembolso_web"


def net_revenue_report(pos_feed: DataFrame, web_feed: DataFrame, fleet_feed: DataFrame) -> DataFrame:
    """Sales, refunds and net revenue per month of silver sales. A web sale is a refund if any parsed
    line with its id has the refund event; this is found while its copies are merged, so the feed is
    parsed once and not joined again."""
    refund = (F.col("evento") == REFUND_EVENT).alias("reembolso")
    copies = normalize_pos(pos_feed).unionByName(
        normalize_web(parse_web_lines(web_feed, keep_text=True), refund), allowMissingColumns=True
    ).unionByName(normalize_fleet(parse_fleet_xml(fleet_feed, keep_text=True)), allowMissingColumns=True)
    silver = quality_filter(standardize_sales(dedup_sales(copies, reembolso=F.max("reembolso")), "reembolso"))
    returned = (F.col("fuente") == "json") & F.coalesce("reembolso", F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("total_venta"))).cast("decimal(18,2)"), zero)

    return silver.groupBy("anio", "mes").agg(
        F.count_if(~returned).alias("ventas"), F.count_if(returned).alias("devoluciones"),
        total(~returned).alias("total_ventas"), total(returned).alias("total_devuelto"),
    ).withColumn("total_neto", (F.col("total_ventas") - F.col("total_devuelto")).cast("decimal(18,2)"))


def feed_quality_report(read: DataFrame, normalized: DataFrame, kept: DataFrame) -> DataFrame:
    """Where each feed's records end: ``read`` has the feeds' input and unparsed rows (``fuente``, ``leidas``,
    ``sin_parsear``), ``normalized`` all parsed rows and ``kept`` one row per sale id."""
    no_date = F.col("fecha").isNull()
    bad_quantity = ~F.coalesce(F.col("cantidad") > 0, F.lit(False))
    bad_price = ~F.coalesce(F.col("precio_unitario") > 0, F.lit(False))
    parsed = normalized.groupBy("fuente").agg(F.count_if(F.col("id_venta").isNull()).alias("sin_id"), F.count("id_venta").alias("con_id"))
    ends = kept.groupBy("fuente").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(no_date).alias("sin_fecha"),
        F.count_if(~no_date & bad_quantity).alias("mala_cantidad"),
        F.count_if(~no_date & ~bad_quantity & bad_price).alias("mal_precio"),
        F.count_if(~no_date & ~bad_quantity & ~bad_price).alias("vigentes"),
    )
    joined = read.join(parsed, "fuente", "left").join(ends, "fuente", "left").na.fill(0)
    return joined.select(
        "fuente", "leidas", "sin_parsear", "sin_id", (F.col("con_id") - F.col("kept")).alias("repetidas"), "sin_fecha", "mala_cantidad", "mal_precio", "vigentes"
    )
