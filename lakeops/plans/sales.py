"""Sales lakehouse jobs: feeds -> bronze -> silver -> gold -> analysis.

Each function takes the Spark session and the folder holding the input tables and returns a
DataFrame. Jobs that persist layers write below the session's work folder (see ``lakeops.session``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeops.operators import analysis, marts, ordering, sales
from lakeops.session import cut_lineage, fresh_dir
from lakeops.sources import files, versioned
from lakeops.sources.feeds import parse_fleet_xml, parse_web_lines
from lakeops.sources.tables import read_table


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, data_dir, n) for n in ("pos_feed", "web_feed", "fleet_feed"))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales as a lazy plan (not written)."""
    return sales.silver_sales(*_feeds(spark, data_dir))


# ---------------------------------------------------------------- bronze


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop feed through headed CSV files (one folder per daily drop file) and back with the feed's
    own schema: values, padding, empty strings and nulls come back unchanged."""
    pos = read_table(spark, data_dir, "pos_feed")
    folder = fresh_dir(spark, "landing/pos_csv")
    files.write_csv_exact(pos, folder, partition_by=["src_file"])
    back = files.read_csv_exact(spark, folder, pos.schema)
    return back.select(*pos.columns)


def ingest_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web line parsed into the web sale schema; lines that are not one JSON object are
    flagged ``parsed`` false."""
    web = parse_web_lines(read_table(spark, data_dir, "web_feed"))
    return web.drop("received_at")


def ingest_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet ``<venta>`` element as 12 typed fields; malformed elements and bad numbers are
    reported in ``parsed`` and ``bad_number``."""
    return parse_fleet_xml(read_table(spark, data_dir, "fleet_feed")).drop("src_file")


def bronze_ingest_to(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Land the three feeds as typed bronze tables under ``root`` (overwriting) and quarantine the
    records that do not parse; returns read, parsed and quarantined counts per feed."""
    pos, web, fleet = _feeds(spark, data_dir)
    # Each parse feeds a bronze table and the quarantine; keep it for the two writes.
    web_rows = parse_web_lines(web, keep_text=True).persist(StorageLevel.MEMORY_AND_DISK)
    # Both tables also keep the text of numbers for the silver number rules.
    fleet_rows = parse_fleet_xml(fleet, keep_text=True).persist(StorageLevel.MEMORY_AND_DISK)
    files.write_layer(pos, f"{root}/bronze/sales_csv")
    files.write_layer(web_rows.filter("parsed").drop("parsed"), f"{root}/bronze/sales_json")
    files.write_layer(fleet_rows.filter("parsed").drop("parsed"), f"{root}/bronze/sales_xml")
    quarantine = web.join(web_rows.filter(~F.col("parsed")).select("record_id"), "record_id", "left_semi").select(
        F.lit("json").alias("fuente"), "record_id", F.col("line").alias("raw")
    ).unionByName(
        fleet.join(fleet_rows.filter(~F.col("parsed")).select("record_id"), "record_id", "left_semi").select(
            F.lit("xml").alias("fuente"), "record_id", F.col("xml").alias("raw")
        )
    )
    files.write_layer(quarantine, f"{root}/bronze/quarantine")
    web_rows.unpersist()
    fleet_rows.unpersist()
    counts = []
    q = spark.read.parquet(f"{root}/bronze/quarantine")
    for fuente, table, feed in (("csv", "sales_csv", pos), ("json", "sales_json", web), ("xml", "sales_xml", fleet)):
        read = feed.agg(F.count(F.lit(1)).alias("rows_read"))
        parsed = spark.read.parquet(f"{root}/bronze/{table}").agg(F.count(F.lit(1)).alias("rows_parsed"))
        quarantined = q.filter(F.col("fuente") == fuente).agg(F.count(F.lit(1)).alias("rows_quarantined"))
        counts.append(
            read.crossJoin(parsed).crossJoin(quarantined).select(
                F.lit(fuente).alias("fuente"),
                "rows_read",
                "rows_parsed",
                "rows_quarantined",
            )
        )
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_ingest_to(spark, data_dir, fresh_dir(spark, "lakehouse"))


# ---------------------------------------------------------------- silver


def normalize_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed record of the three feeds in the common 12-column shape with its source tag."""
    return sales.normalize_source(*_feeds(spark, data_dir))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the normalized feeds by column name (missing columns null)."""
    pos, web, fleet = _feeds(spark, data_dir)
    web_rows = sales.normalize_web(parse_web_lines(web, keep_text=True)).drop("sucursal")
    fleet_rows = sales.normalize_fleet(parse_fleet_xml(fleet, keep_text=True)).drop("sucursal", "canal", "metodo_pago")
    return sales.union_sources(sales.normalize_pos(pos), web_rows, fleet_rows)


def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One survivor per sale id, chosen before any validity check."""
    return sales.dedup_sales(sales.normalize_source(*_feeds(spark, data_dir)))


def standardize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated sales with cleaned text, sale total, year and month; no rows removed."""
    return sales.standardize_sales(sales.dedup_sales(sales.normalize_source(*_feeds(spark, data_dir))))


def quality_filter(spark: SparkSession, data_dir: str, max_qty: int | None = None) -> DataFrame:
    """Standardized sales with a date, positive quantity and price (optional quantity cap)."""
    return sales.quality_filter(standardize_sales(spark, data_dir), max_qty)


def silver_sales_build_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the silver table at ``path`` (overwrite) and return it read back. The surviving rows per
    source are reported beside it, at ``<path>_by_source``."""
    files.write_layer(silver(spark, data_dir), path)
    written = spark.read.parquet(path)
    files.write_layer(sales.rows_by_source(written), f"{path}_by_source")
    return written


def feed_quality_report_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the silver table at ``path`` and beside it, at ``<path>_quality``, where each feed lost records."""
    pos, web, fleet = _feeds(spark, data_dir)
    normalized = cut_lineage(sales.normalize_source(pos, web, fleet))
    kept = cut_lineage(sales.dedup_sales(normalized))
    files.write_layer(sales.quality_filter(sales.standardize_sales(kept)), path)
    feeds = {"csv": pos.select(F.lit(True).alias("parsed")), "json": parse_web_lines(web), "xml": parse_fleet_xml(fleet)}
    counts = [
        rows.agg(F.lit(fuente).alias("fuente"), F.count(F.lit(1)).alias("leidas"), F.count_if(~F.col("parsed")).alias("sin_parsear"))
        for fuente, rows in feeds.items()
    ]
    read = counts[0].unionByName(counts[1]).unionByName(counts[2])
    files.write_layer(sales.feed_quality_report(read, normalized, kept), f"{path}_quality")
    return spark.read.parquet(f"{path}_quality")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality_report_to(spark, data_dir, fresh_dir(spark, "lakehouse/silver/sales_clean"))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.month_close_restatement(*_feeds(spark, data_dir))


def net_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.net_revenue_report(*_feeds(spark, data_dir))


def silver_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales from the bronze tables under ``root`` (no raw record is parsed again)."""
    pos = spark.read.parquet(f"{root}/bronze/sales_csv")
    web = spark.read.parquet(f"{root}/bronze/sales_json").withColumn("parsed", F.lit(True))
    fleet = spark.read.parquet(f"{root}/bronze/sales_xml").withColumn("parsed", F.lit(True))
    normalized = sales.union_sources(sales.normalize_pos(pos), sales.normalize_web(web), sales.normalize_fleet(fleet))
    return sales.quality_filter(sales.standardize_sales(sales.dedup_sales(normalized)))


def silver_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_sales_build_to(spark, data_dir, fresh_dir(spark, "lakehouse/silver/sales_clean"))


def rows_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.rows_by_source(silver(spark, data_dir))


# ---------------------------------------------------------------- gold


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_by_category(silver(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_by_country(silver(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_by_month(silver(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return marts.top_products(silver(spark, data_dir), k)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_kpis(silver(spark, data_dir))


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_by_channel(silver(spark, data_dir))


def gold_marts_from(spark: SparkSession, silver_df: DataFrame, root: str) -> DataFrame:
    """Write the five gold marts under ``root`` (overwrite), export each as one headed CSV, and
    report each mart's row count and revenue (read from the written tables)."""
    reports = []
    for name, (builder, money_col) in marts.MART_BUILDERS.items():
        table = f"{root}/gold/{name}"
        files.write_layer(builder(silver_df), table)
        written = spark.read.parquet(table)
        files.export_bi_csv(written, f"{root}/export/{name}")
        reports.append(
            written.agg(
                F.lit(name).alias("mart"),
                F.count(F.lit(1)).alias("filas"),
                F.sum(money_col).cast("decimal(18,2)").alias("total_vendido"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def gold_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "lakehouse")
    silver_df = silver_sales_build_to(spark, data_dir, f"{root}/silver/sales_clean")
    return gold_marts_from(spark, silver_df, root)


def export_bi_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country mart written as one headed CSV and read back as text."""
    folder = fresh_dir(spark, "export/ventas_por_pais")
    files.export_bi_csv(marts.sales_by_country(silver(spark, data_dir)), folder)
    return files.read_csv_text(spark, folder)


def layer_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver overwritten into a layer location and scanned back, projected."""
    path = fresh_dir(spark, "lakehouse/silver/layer")
    files.write_layer(silver(spark, data_dir), path)
    return files.read_layer(spark, path, ["id_venta", "fuente", "total_venta"])


# ---------------------------------------------------------------- analysis


def top_spenders_sql(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analysis.top_spenders_sql(spark, silver(spark, data_dir), k)


def top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.top_customer(silver(spark, data_dir))


def customer_avg_ticket(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analysis.customer_avg_ticket(silver(spark, data_dir), k)


def top_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analysis.top_sales(silver(spark, data_dir), k)


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.pareto_curve(silver(spark, data_dir))


def pareto_count(spark: SparkSession, data_dir: str, share: float = 0.80) -> DataFrame:
    return analysis.pareto_count(silver(spark, data_dir), share)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.customer_cohorts(silver(spark, data_dir))


def business_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four report sections read one materialized silver instead of re-deriving it each."""
    return analysis.business_analysis_report(cut_lineage(silver(spark, data_dir)))


# ---------------------------------------------------------------- whole refresh


def lakehouse_refresh_to(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Bronze, silver, gold and analysis in order under ``root``; a step runs only if the previous
    one succeeded, and every step overwrites its outputs so a rerun completes a stopped refresh."""
    steps = []

    def bronze() -> int:
        counts = bronze_ingest_to(spark, data_dir, root)
        return int(counts.agg(F.sum("rows_parsed")).first()[0])

    def silver_step() -> int:
        files.write_layer(silver_from_bronze(spark, root), f"{root}/silver/sales_clean")
        return spark.read.parquet(f"{root}/silver/sales_clean").count()

    def gold() -> int:
        silver_df = spark.read.parquet(f"{root}/silver/sales_clean")
        return int(gold_marts_from(spark, silver_df, root).agg(F.sum("filas")).first()[0])

    def analysis_step() -> int:
        silver_df = spark.read.parquet(f"{root}/silver/sales_clean")
        files.write_layer(analysis.business_analysis_report(silver_df), f"{root}/gold/analisis_negocio")
        return spark.read.parquet(f"{root}/gold/analisis_negocio").count()

    for order, (name, step) in enumerate(
        (("bronze", bronze), ("silver", silver_step), ("gold", gold), ("analysis", analysis_step)), start=1
    ):
        try:
            rows = step()
        except Exception as exc:
            raise RuntimeError(f"lakehouse refresh stopped at step {order} ({name})") from exc
        steps.append((order, name, rows))
    return spark.createDataFrame(steps, "orden int, paso string, filas bigint")


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse_refresh_to(spark, data_dir, fresh_dir(spark, "lakehouse"))


# ---------------------------------------------------------------- versions and raw files


def versioned_silver_history(spark: SparkSession, data_dir: str, path: str) -> None:
    """Two overwrites of silver in a versioned table: all rows, then rows with quantity <= 8."""
    silver_df = silver(spark, data_dir)
    versioned.write_version(silver_df, path)
    versioned.write_version(sales.quality_filter(spark.read.parquet(f"{path}/data/version=0"), max_qty=8), path)


def versioned_silver_snapshot(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    path = fresh_dir(spark, "lakehouse/lab/silver_time_travel")
    versioned_silver_history(spark, data_dir, path)
    return versioned.snapshot_as_of(spark, path, version)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "lakehouse/lab/silver_time_travel")
    versioned_silver_history(spark, data_dir, path)
    return versioned.snapshot_history(spark, path)


VENTA_XML_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in (
        "id_venta", "fecha", "id_cliente", "pais", "producto", "categoria", "cantidad",
        "precio_unitario", "monto", "vehiculo_id", "lat", "lon",
    )]
)


def venta_elements(fleet_rows: DataFrame) -> DataFrame:
    """The children of every well-formed ``venta`` element as their own text, so that a number such as
    ``12,50`` is written as it came. ``fleet_rows`` are parsed records that keep their text."""
    texts = {n.removeprefix("text_"): n for n in fleet_rows.columns if n.startswith("text_")}
    return fleet_rows.filter("parsed").select(*[F.col(texts.get(f.name, f.name)).alias(f.name) for f in VENTA_XML_SCHEMA.fields])


def export_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_raw_feeds_to(spark, data_dir, fresh_dir(spark, "raw"))


def export_raw_feeds_to(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the three feeds as raw files below ``root`` (headed CSV, JSON lines, XML documents of
    ``venta`` elements) and count what reads back."""
    pos, web, fleet = _feeds(spark, data_dir)
    files.write_csv_exact(pos, f"{root}/csv")
    files.write_json_lines(web, f"{root}/jsonl")
    fleet_rows = parse_fleet_xml(fleet, keep_text=True)
    good = venta_elements(fleet_rows)
    files.write_xml_document(good, f"{root}/xml", "telemetria_flota", "venta")
    csv_back = files.read_csv_exact(spark, f"{root}/csv", pos.schema)
    json_back = spark.read.text(f"{root}/jsonl")
    xml_back = files.read_xml_rows(spark, f"{root}/xml", "venta", VENTA_XML_SCHEMA)
    counts = [
        ("csv", pos, csv_back, None),
        ("jsonl", web, json_back, None),
        ("xml", good, xml_back, fleet_rows.filter(~F.col("parsed"))),
    ]
    out = None
    for fmt, written, back, skipped in counts:
        row = written.agg(F.count(F.lit(1)).alias("filas_escritas")).crossJoin(
            back.agg(F.count(F.lit(1)).alias("filas_leidas"))
        )
        skipped_count = (
            skipped.agg(F.count(F.lit(1)).alias("omitidas")) if skipped is not None else spark.range(1).select(F.lit(0).cast("bigint").alias("omitidas"))
        )
        row = row.crossJoin(skipped_count).select(F.lit(fmt).alias("formato"), "filas_escritas", "filas_leidas", "omitidas")
        out = row if out is None else out.unionByName(row)
    return out


def dense_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop rows numbered 1..n without gaps by (id_venta, loaded_at, remaining columns, nulls last)."""
    pos = read_table(spark, data_dir, "pos_feed")
    rest = [c for c in pos.columns if c not in ("id_venta", "loaded_at")]
    order = [F.col("id_venta"), F.col("loaded_at")] + [F.col(c).asc_nulls_last() for c in rest]
    return ordering.dense_row_index(pos, order).select("rn", "id_venta", "loaded_at")
