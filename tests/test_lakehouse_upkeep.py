"""Incremental loads against a rebuild after every day, and erasure of customers from all layers."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeops.operators import sales
from lakeops.plans import erasure, incremental
from lakeops.plans.sales import silver_from_bronze
from lakeops.sources import versioned
from lakeops.sources.tables import read_table

from .conftest import rows


def day(n, hour=12):
    return dt.datetime(2026, 1, n, hour)


def shop(sale, n, quantity="1", customer=1, date="2026-01-01", hour=12):
    return (sale, date, customer, "Guatemala", "S", "P", "C", quantity, "10.00", "Web", "Tarjeta", "f", day(n, hour))


def web_line(record, sale, n, customer=1, quantity=1):
    sold = {"id_venta": sale, "fecha": "2026-01-02", "id_cliente": customer, "pais": "Guatemala", "producto": "P", "categoria": "C", "cantidad": quantity, "precio_unitario": 5.5}
    return (record, day(n), json.dumps(sold))


def fleet_row(record, sale, customer=1):
    return (record, "w", f"<venta><id_venta>{sale}</id_venta><fecha>2026-01-01</fecha><id_cliente>{customer}</id_cliente><cantidad>2</cantidad><precio_unitario>3.00</precio_unitario></venta>")


# Made-up sales: copies that change, replace and remove a sale, a resent one, a late one, and cut records.
SHOP = [
    shop(1, 1, "5"), shop(2, 1), shop(3, 1, "5"), shop(1, 2, "2"), shop(2, 2), shop(3, 3, "0"), shop(4, 3), shop(3, 5), shop(20, 5, date="x"),
    shop(10, 5, customer=7), shop(5, 5, customer=7), shop(None, 6), shop(6, 6, hour=0), shop(6, 6, "1", customer=7, hour=23),
]
WEB = [web_line(1, 5, 1), web_line(2, 1, 1), web_line(3, 7, 3, customer=7), (4, day(4), '{"id_venta": 8, "id_cliente": 7, "fe'), (5, day(4), '{"id_venta": 9, "id_cliente": 77, "fe'), web_line(6, 20, 2)]
FLEET = [fleet_row(1, 10), fleet_row(2, 11, customer=7), (3, "w", "<venta><id_cliente>7</id_cliente>"), fleet_row(4, 2)]


@pytest.fixture(scope="module")
def feeds(spark, tiny, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name, made, columns in (("pos_feed", SHOP, None), ("web_feed", WEB, ("record_id", "received_at", "line")), ("fleet_feed", FLEET, ("record_id", "src_file", "xml"))):
        schema = spark.read.parquet(f"{tiny}/{name}.parquet").schema
        order = columns or ("id_venta", "fecha", "id_cliente", "pais", "sucursal", "producto", "categoria", "cantidad", "precio_unitario", "canal", "metodo_pago", "src_file", "loaded_at")
        spark.createDataFrame([tuple(dict(zip(order, row, strict=True))[f.name] for f in schema) for row in made], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rebuilt_log(spark, folder):
    """Silver built anew after every day, and compared with the day before in plain Python."""
    pos, web, fleet = (read_table(spark, folder, n) for n in ("pos_feed", "web_feed", "fleet_feed"))

    def silver(until):
        built = sales.silver_sales(pos.filter(F.col("loaded_at") < until), web.filter(F.col("received_at") < until), fleet)
        return {r.id_venta: tuple(r) for r in built.collect()}

    log, before = [], silver(day(1, 0))
    for n in range(1, 7):
        landed = sum(r[-1].day == n for r in SHOP) + sum(r[1].day == n for r in WEB)
        now = silver(day(n + 1, 0))
        both = before.keys() & now.keys()
        total = sum(r[sales.SILVER_COLUMNS.index("total_venta")] for r in now.values())
        log.append((day(n).date(), landed, len(now.keys() - before.keys()), sum(before[i] != now[i] for i in both), len(before.keys() - now.keys()), len(now), total))
        before = now
    return log, before


@pytest.mark.parametrize("days", [1, 4, 400])
def test_incremental_load_equals_rebuilds(spark, feeds, tmp_path, days):
    expected, silver = rebuilt_log(spark, feeds)
    assert any(line[3] for line in expected) and any(line[4] for line in expected)
    root = str(tmp_path / "lake")
    assert rows(incremental.incremental_silver_load_to(spark, feeds, root, days), "dia") == expected
    assert {r.id_venta: tuple(r) for r in incremental.current_silver(spark, root).collect()} == silver
    assert spark.read.parquet(f"{root}/quarantine").count() == 3
    assert not incremental.load_days(spark, feeds, root, days)


def test_stopped_load_continues(spark, feeds, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    assert incremental.load_days(spark, feeds, root, 2)
    write = incremental.write_layer

    def stop_before_log(df, path):
        if "/log/" in path:
            raise OSError("stopped")
        write(df, path)

    monkeypatch.setattr(incremental, "write_layer", stop_before_log)
    with pytest.raises(OSError):
        incremental.load_days(spark, feeds, root, 2)
    monkeypatch.undo()
    expected, _ = rebuilt_log(spark, feeds)
    assert rows(incremental.incremental_silver_load_to(spark, feeds, root, 1), "dia") == expected


def test_erasure_reaches_every_layer(spark, feeds, monkeypatch):
    made = []
    monkeypatch.setattr(erasure, "fresh_dir", lambda s, n, new=erasure.fresh_dir: made.append(new(s, n)) or made[-1])
    report = rows(erasure.customer_erasure(spark, feeds, [7]), "tabla")
    root = made[0]
    theirs = erasure.is_theirs([7])
    # The fleet's copy of sale 10 and the web's copy of sale 5 take the place of the erased shop copies.
    assert report == [("csv", 14, 3, 11), ("cuarentena", 3, 2, 1), ("json", 4, 1, 3), ("silver", 8, 4, 6), ("xml", 3, 1, 2)]
    for table in ("bronze/sales_csv", "bronze/sales_json", "bronze/sales_xml", "silver/sales_clean", "silver/versions/data/version=0"):
        left = spark.read.parquet(f"{root}/{table}")
        assert left.count() > 0 and left.filter(theirs).count() == 0
    assert rows(spark.read.parquet(f"{root}/silver/sales_clean"), "id_venta") == rows(silver_from_bronze(spark, root), "id_venta")
    assert versioned.snapshot_history(spark, f"{root}/silver/versions").count() == 1
    again = rows(erasure.erase_customers(spark, root, [7], [f"{root}/silver/versions"]), "tabla")
    assert [(t, 0, after) for t, _, _, after in report] == [(t, gone, after) for t, _, gone, after in again]
