"""Silver sales kept up to date from the records that land each day, without a rebuild.

Below the job's folder every load adds one part, numbered by its first day, to each of these tables:

* ``copies``: the copy of each touched sale id that survived the load, valid or not;
* ``silver``: the touched sales as they are after it (``vigente`` false: not in silver any more);
* ``quarantine``: records that do not parse;
* ``log``: what every day changed. It is written last, and only loads in the log count, so a load that
  stopped is simply done again, over its own unfinished parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.timefns import ts_lit, utc_date
from lakeops.operators import sales
from lakeops.operators.ordering import latest_per_key
from lakeops.session import cut_lineage, fresh_dir
from lakeops.sources.feeds import parse_fleet_xml, parse_web_lines
from lakeops.sources.files import write_layer
from lakeops.sources.tables import read_table

LOG_COLUMNS = ["dia", "registros", "nuevas", "cambiadas", "retiradas", "ventas", "total"]
MONEY = "decimal(18,2)"
EPOCH = dt.date(1970, 1, 1)


def load_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of the loads below ``root`` and the load of each day; None before the first load."""
    try:
        return spark.read.parquet(f"{root}/log")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def current_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales after the last finished load: the newest row of each sale id, unless it was removed."""
    last = load_log(spark, root).agg(F.max("load")).first()[0]
    rows = spark.read.parquet(f"{root}/silver").filter(F.col("load") <= last)
    return latest_per_key(rows, ["id_venta"], ["load"]).filter("vigente").select(*sales.SILVER_COLUMNS)


def _midnight(day: dt.date) -> Column:
    return ts_lit(dt.datetime(day.year, day.month, day.day))


def _silver_values(copies: DataFrame) -> DataFrame:
    """Copies with their ``dia`` as silver rows, invalid ones included, and whether they are ``vigente``."""
    return sales.standardize_sales(copies, "dia").withColumn("vigente", sales.is_valid_sale())


def _changes(values: DataFrame, first: dt.date) -> DataFrame:
    """Per day from ``first`` how many sales its records added, changed and removed, and by how much the
    number and the total of silver sales moved. ``values`` has a row per sale id and day with new copies."""
    in_silver = F.when(F.col("vigente"), F.struct(*sales.SILVER_COLUMNS))
    before = F.lag("_after").over(Window.partitionBy("id_venta").orderBy("dia"))
    steps = values.withColumn("_after", in_silver).withColumn("_before", before).filter(F.col("dia") >= F.lit(first))
    was, now = F.col("_before").isNotNull(), F.col("_after").isNotNull()
    moved = F.coalesce("_after.total_venta", F.lit(0)) - F.coalesce("_before.total_venta", F.lit(0))
    return steps.groupBy("dia").agg(
        F.count_if(~was & now).alias("nuevas"),
        F.count_if(was & now & ~F.col("_before").eqNullSafe(F.col("_after"))).alias("cambiadas"),
        F.count_if(was & ~now).alias("retiradas"),
        F.sum(moved).alias("_moved"),
    )


def load_days(spark: SparkSession, data_dir: str, root: str, days: int) -> bool:
    """Load the next ``days`` days, from the first on which a record landed that the log does not have yet;
    False if there is none. Only their records are read and parsed, and only the sale ids in them are looked up among
    the survivors of earlier loads. Fleet records carry no landing time and come with the first load."""
    pos, web = read_table(spark, data_dir, "pos_feed"), read_table(spark, data_dir, "web_feed")
    log = load_log(spark, root)
    done = log.agg(F.max("dia").alias("dia"), F.max("load").alias("load"), F.max(F.struct("dia", "ventas", "total")).alias("last")).first() if log is not None else None
    if done:
        after = _midnight(done["dia"] + dt.timedelta(days=1))
        pos, web = pos.filter(F.col("loaded_at") >= after), web.filter(F.col("received_at") >= after)
    landed = pos.select(F.col("loaded_at").alias("at")).unionByName(web.select(F.col("received_at").alias("at")))
    first = landed.agg(utc_date(F.min("at"))).first()[0]
    if first is None:
        return False
    end = _midnight(first + dt.timedelta(days=days))
    pos, web, landed = pos.filter(F.col("loaded_at") < end), web.filter(F.col("received_at") < end), landed.filter(F.col("at") < end)
    part = f"load={(first - EPOCH).days}"

    day_before = F.lit(first - dt.timedelta(days=1)).alias("dia")
    web_rows = cut_lineage(parse_web_lines(web, keep_text=True))
    copies = sales.normalize_pos(pos, utc_date("loaded_at").alias("dia")).unionByName(
        sales.normalize_web(web_rows, utc_date("received_at").alias("dia")), allowMissingColumns=True
    )
    unparsed = web.join(web_rows.filter("not parsed").select("record_id"), "record_id", "left_semi").select(F.lit("json").alias("fuente"), "record_id", F.col("line").alias("raw"))
    if done:
        earlier = spark.read.parquet(f"{root}/copies").filter(F.col("load") <= done["load"]).join(copies.select("id_venta"), "id_venta", "left_semi")
        copies = copies.unionByName(earlier.select(*sales.SALE_COLUMNS, day_before))
    else:
        fleet = read_table(spark, data_dir, "fleet_feed")
        fleet_rows = cut_lineage(parse_fleet_xml(fleet, keep_text=True))
        copies = copies.unionByName(sales.normalize_fleet(fleet_rows, day_before), allowMissingColumns=True)
        bad = fleet.join(fleet_rows.filter("not parsed").select("record_id"), "record_id", "left_semi")
        unparsed = unparsed.unionByName(bad.select(F.lit("xml").alias("fuente"), "record_id", F.col("xml").alias("raw")))
    write_layer(unparsed, f"{root}/quarantine/{part}")

    # The copies of a day are merged before they are shuffled; the survivor so far is then the smallest up to that day.
    daily = copies.filter("id_venta is not null").groupBy("id_venta", "dia").agg(F.min(sales.preferred_copy()).alias("_copy"))
    so_far = Window.partitionBy("id_venta").orderBy("dia")
    survivors = daily.withColumn("_copy", F.min("_copy").over(so_far)).withColumn("_last", F.lead("dia").over(so_far).isNull())
    survivors = cut_lineage(survivors.select(*sales.copied_sale("_copy"), "dia", "_last"))
    values = _silver_values(survivors)
    write_layer(survivors.filter("_last").select(*sales.SALE_COLUMNS), f"{root}/copies/{part}")
    write_layer(_silver_values(survivors.filter("_last")).drop("dia"), f"{root}/silver/{part}")

    if done:
        ventas, total = done["last"]["ventas"], done["last"]["total"]
    else:
        start = values.filter((F.col("dia") < F.lit(first)) & F.col("vigente"))
        ventas, total = start.agg(F.count(F.lit(1)), F.coalesce(F.sum("total_venta"), F.lit(0))).first()
    # One row per day from here on.
    per_day = landed.groupBy(utc_date("at").alias("dia")).agg(F.count(F.lit(1)).alias("registros")).join(_changes(values, first), "dia", "left").na.fill(0)
    to_date = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = per_day.withColumns({
        "ventas": F.lit(ventas) + F.sum(F.col("nuevas") - F.col("retiradas")).over(to_date),
        "total": (F.lit(total).cast("decimal(28,2)") + F.sum("_moved").over(to_date)).cast(MONEY),
    })
    write_layer(lines.select(*LOG_COLUMNS).coalesce(1), f"{root}/log/{part}")
    return True


def incremental_silver_load_to(spark: SparkSession, data_dir: str, root: str, days_per_load: int) -> DataFrame:
    """Load all days that landed since the last run, ``days_per_load`` at a time, and return the whole log."""
    while load_days(spark, data_dir, root, days_per_load):
        pass
    log = load_log(spark, root)
    return spark.createDataFrame([], "dia date, registros bigint, nuevas bigint, cambiadas bigint, retiradas bigint, ventas bigint, total decimal(18,2)") if log is None else log.select(*LOG_COLUMNS)


def incremental_silver_load(spark: SparkSession, data_dir: str, days_per_load: int = 240) -> DataFrame:
    """A backlog is loaded in stretches of ``days_per_load`` days, each with its days apart in the log; in daily
    use a run finds one new day."""
    return incremental_silver_load_to(spark, data_dir, fresh_dir(spark, "lakehouse/incremental"), days_per_load)
