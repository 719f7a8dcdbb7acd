"""Erasure of customers from a lakehouse on their request: bronze, quarantine, silver, gold and kept versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators import analysis
from lakeops.plans.sales import bronze_ingest_to, gold_marts_from, silver_from_bronze
from lakeops.session import fresh_dir
from lakeops.sources import versioned
from lakeops.sources.files import rewrite_layer, write_layer

BRONZE_TABLES = {"csv": "sales_csv", "json": "sales_json", "xml": "sales_xml"}
# In text that does not parse: the field's name, then signs and blanks only, then a whole number.
CUSTOMER_IN_TEXT = r"id_cliente[^\p{L}\p{Nd}]*(\p{Nd}+)"


def is_theirs(customers: Sequence[int]) -> Column:
    """Rows of the customers; a row without a customer is nobody's."""
    return F.coalesce(F.col("id_cliente").isin(list(customers)), F.lit(False))


def names_them(raw: str, customers: Sequence[int]) -> Column:
    """Unparsed text that names one of the customers."""
    numbers = F.regexp_extract_all(raw, F.lit(CUSTOMER_IN_TEXT), F.lit(1))
    return F.coalesce(F.arrays_overlap(numbers, F.array(*[F.lit(str(c)) for c in customers])), F.lit(False))


def _tally(rows: DataFrame, theirs: Column) -> tuple[int, int]:
    return tuple(rows.agg(F.count(F.lit(1)), F.count_if(theirs)).first())


def erase_customers(spark: SparkSession, root: str, customers: Sequence[int], versioned_tables: Sequence[str] = ()) -> DataFrame:
    """Remove the customers' records from the lakehouse below ``root`` and rebuild what depends on them.

    Bronze and quarantine lose exactly their rows; tables without any are left as they are. Silver is built
    again from what remains, since another customer's copy of an erased sale id may now count, and so are the
    gold marts and the analysis. Versions kept in ``versioned_tables`` stay readable without their rows. Returns
    the rows before and after and the customers' share per table. A run that stopped can be repeated.
    """
    bronze = {name: (f"{root}/bronze/{table}", is_theirs(customers)) for name, table in BRONZE_TABLES.items()}
    bronze["cuarentena"] = (f"{root}/bronze/quarantine", names_them("raw", customers))
    report = []
    silver_path = f"{root}/silver/sales_clean"
    silver_before = _tally(spark.read.parquet(silver_path), is_theirs(customers))
    for name, (path, theirs) in bronze.items():
        before, gone = _tally(spark.read.parquet(path), theirs)
        if gone:
            rewrite_layer(spark, path, ~theirs)
        report.append((name, before, gone, spark.read.parquet(path).count()))
    for path in versioned_tables:
        versioned.rewrite_versions(spark, path, ~is_theirs(customers))
    write_layer(silver_from_bronze(spark, root), silver_path)
    silver = spark.read.parquet(silver_path)
    gold_marts_from(spark, silver, root)
    write_layer(analysis.business_analysis_report(silver), f"{root}/gold/analisis_negocio")
    report.append(("silver", *silver_before, silver.count()))
    return spark.createDataFrame(report, "tabla string, filas_antes bigint, filas_cliente bigint, filas_despues bigint")


def customer_erasure(spark: SparkSession, data_dir: str, customers: Sequence[int] = (777,)) -> DataFrame:
    """Load the feeds into a lakehouse that also keeps a version of silver, and erase the customers from it."""
    root = fresh_dir(spark, "lakehouse")
    bronze_ingest_to(spark, data_dir, root)
    write_layer(silver_from_bronze(spark, root), f"{root}/silver/sales_clean")
    versioned.write_version(spark.read.parquet(f"{root}/silver/sales_clean"), f"{root}/silver/versions")
    return erase_customers(spark, root, customers, [f"{root}/silver/versions"])
