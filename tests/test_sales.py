"""Sales lakehouse: parsing, survivor choice, standardization, quality rules, marts, Pareto."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeops.operators import analysis, marts, ordering, sales
from lakeops.plans import sales as jobs
from lakeops.sources.feeds import parse_fleet_xml, parse_web_lines
from lakeops.sources.tables import read_table
from tests.conftest import rows

POS_SCHEMA = (
    "id_venta bigint, fecha string, id_cliente bigint, pais string, sucursal string, producto string, categoria string, "
    "cantidad string, precio_unitario string, canal string, metodo_pago string, src_file string, loaded_at timestamp"
)
LOADED = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def pos(spark, records):
    full = [r + ("f.csv", LOADED) for r in records]
    return spark.createDataFrame(full, POS_SCHEMA)


def empty_web(spark):
    return spark.createDataFrame([], "record_id bigint, received_at timestamp, line string")


def empty_fleet(spark):
    return spark.createDataFrame([], "record_id bigint, src_file string, xml string")


def test_shop_fields_are_parsed_leniently(spark):
    df = pos(spark, [
        (1, "2025-03-04", 7, "x", "s", "p", "c", " 3", "10.25", "Web", "T"),
        (2, "2025-02-30", 7, "x", "s", "p", "c", "2.7", "1,250.00", "Web", "T"),
        (3, "31/12/2025", 7, "x", "s", "p", "c", "tres", "abc", "Web", "T"),
        (4, "2025-03-04T10:00:00", 7, "x", "s", "p", "c", "", None, "Web", "T"),
        (5, None, None, None, None, None, None, None, "-1.00", None, None),
    ])
    out = rows(sales.normalize_pos(df).select("id_venta", "fecha", "cantidad", "precio_unitario"), "id_venta")
    assert out == [
        (1, dt.date(2025, 3, 4), 3, 10.25),
        (2, None, 2, None),
        (3, None, None, None),
        (4, dt.date(2025, 3, 4), None, None),
        (5, None, None, -1.0),
    ]


def test_web_lines_parse_only_whole_json_objects(spark):
    # Made-up web feed lines: valid, truncated, escaped accent, quoted quantity, trailing junk.
    lines = [
        (1, LOADED, '{"id_venta": 10, "pais": "Panam\\u00e1", "cantidad": "3", "precio_unitario": 2.5, "cupon": "X1"}'),
        (2, LOADED, '{"id_venta": 11, "cantidad": 2'),
        (3, LOADED, '{"id_venta": 12, "pais": "Panamá", "cantidad": 2.7, "extra": 1}'),
        (4, LOADED, '{"id_venta": 13} trailing'),
        (5, LOADED, '[1, 2]'),
    ]
    df = spark.createDataFrame(lines, "record_id bigint, received_at timestamp, line string")
    out = rows(parse_web_lines(df).select("record_id", "parsed", "id_venta", "pais", "cantidad", "cupon"), "record_id")
    assert out == [
        (1, True, 10, "Panamá", 3, "X1"),
        (2, False, None, None, None, None),
        (3, True, 12, "Panamá", None, None),
        (4, False, None, None, None, None),
        (5, False, None, None, None, None),
    ]


def test_fleet_xml_elements_are_checked_and_typed(spark):
    docs = [
        (1, "a", "<venta><id_venta>5</id_venta><pais>  a &amp; b </pais><precio_unitario>12,50</precio_unitario></venta>"),
        (2, "a", "<venta>\n  <id_venta>6</id_venta>\n  <precio_unitario>12.50</precio_unitario>\n</venta>"),
        (3, "a", "<venta><id_venta>7</id_venta><lat>1.5</lat"),
        (4, "a", "<otra><id_venta>8</id_venta></otra>"),
    ]
    df = spark.createDataFrame(docs, "record_id bigint, src_file string, xml string")
    out = rows(parse_fleet_xml(df).select("record_id", "parsed", "bad_number", "id_venta", "pais", "precio_unitario"), "record_id")
    assert out == [
        (1, True, True, 5, "a & b", None),
        (2, True, False, 6, None, 12.5),
        (3, False, False, None, None, None),
        (4, False, False, None, None, None),
    ]


def test_survivor_is_chosen_before_validity(spark):
    shop = pos(spark, [(1, "2025-03-04", 7, "x", "s", "p", "c", "0", "10.00", "Web", "T")])
    # Made-up web line repeating sale 1 with a valid quantity: the shop copy still wins.
    web = spark.createDataFrame(
        [(1, LOADED, '{"id_venta": 1, "fecha": "2025-03-04", "cantidad": 2, "precio_unitario": 10.0}')],
        "record_id bigint, received_at timestamp, line string",
    )
    deduped = sales.dedup_sales(sales.normalize_source(shop, web, empty_fleet(spark)))
    assert rows(deduped.select("fuente", "cantidad")) == [("csv", 0)]
    assert sales.silver_sales(shop, web, empty_fleet(spark)).count() == 0


def test_survivor_within_a_feed_is_smallest_with_nulls_last(spark):
    shop = pos(spark, [
        (1, "2025-03-04", None, "x", "s", "p", "c", "1", "1.00", "Web", "T"),
        (1, "2025-03-04", 9, "x", "s", "p", "c", "1", "1.00", "Web", "T"),
        (1, "2025-03-04", 8, "x", "s", "p", "c", "1", "1.00", "Web", "T"),
        (None, "2025-03-04", 1, "x", "s", "p", "c", "1", "1.00", "Web", "T"),
    ])
    out = rows(sales.dedup_sales(sales.normalize_pos(shop)).select("id_venta", "id_cliente"))
    assert out == [(1, 8)]


def test_standardize_trims_title_cases_and_totals(spark):
    shop = pos(spark, [(1, "2025-03-04", 7, "  el SALVADOR ", " S1 ", " audio ", " audio ", "3", "10.25", "Web", "T")])
    std = sales.standardize_sales(sales.normalize_pos(shop))
    assert rows(std.select("pais", "sucursal", "producto", "categoria", "total_venta", "anio", "mes")) == [
        ("El Salvador", "S1", "audio", "Audio", Decimal("30.75"), 2025, 3)
    ]
    again = std.select(*[F.initcap(F.trim("pais")).alias("pais")])
    assert rows(again) == [("El Salvador",)]


def test_quality_filter_drops_invalid_rows_without_errors(spark):
    shop = pos(spark, [
        (1, "x", 7, "a", "s", "p", "c", "1", "1.00", "Web", "T"),
        (2, "2025-03-04", 7, "a", "s", "p", "c", "0", "1.00", "Web", "T"),
        (3, "2025-03-04", 7, "a", "s", "p", "c", "1", "-1.00", "Web", "T"),
        (4, "2025-03-04", 7, "a", "s", "p", "c", None, "1.00", "Web", "T"),
        (5, "2025-03-04", 7, "a", "s", "p", "c", "9", "1.00", "Web", "T"),
        (6, "2025-03-04", 7, "a", "s", "p", "c", "8", "1.00", "Web", "T"),
    ])
    std = sales.standardize_sales(sales.normalize_pos(shop))
    assert rows(sales.quality_filter(std).select("id_venta"), "id_venta") == [(5,), (6,)]
    assert rows(sales.quality_filter(std, max_qty=8).select("id_venta")) == [(6,)]


def silver_of(spark, totals):
    """Silver-shaped rows: one sale per (customer, total)."""
    data = [
        ("csv", i + 1, dt.date(2025, 3, 1), cust, "P", None, "prod", "Cat", 1, float(t), None, None, Decimal(str(t)), 2025, 3)
        for i, (cust, t) in enumerate(totals)
    ]
    schema = (
        "fuente string, id_venta bigint, fecha date, id_cliente bigint, pais string, sucursal string, producto string, "
        "categoria string, cantidad int, precio_unitario double, canal string, metodo_pago string, total_venta decimal(18,2), "
        "anio int, mes int"
    )
    return spark.createDataFrame(data, schema)


def test_pareto_ties_share_a_running_total(spark):
    s = silver_of(spark, [(1, 40), (2, 20), (3, 20), (4, 20)])
    curve = rows(analysis.pareto_curve(s).select("id_cliente", "acumulado"), "id_cliente")
    assert curve == [(1, Decimal("40.00")), (2, Decimal("100.00")), (3, Decimal("100.00")), (4, Decimal("100.00"))]
    assert rows(analysis.pareto_count(s)) == [(2, Decimal("100.00"), 4)]
    s2 = silver_of(spark, [(1, 50), (2, 30), (3, 15), (4, 5)])
    assert rows(analysis.pareto_count(s2).select("clientes")) == [(2,)]


def test_pareto_running_total_matches_a_plain_window(spark):
    totals = [(c, (c * 37) % 23 + 1) for c in range(1, 400)] + [(None, 5)]
    s = silver_of(spark, totals)
    ours = {r[0]: r[1] for r in analysis.pareto_curve(s).select("id_cliente", "acumulado").collect()}
    values = [t for _, t in totals]
    for cust, t in totals:
        assert ours[cust] == Decimal(sum(v for v in values if v >= t))


def test_marts_agree_on_revenue(spark, tiny):
    from lakeops.plans.sales import silver

    s = silver(spark, tiny).cache()
    revenue = s.agg(F.sum("total_venta")).first()[0]
    for mart in (marts.sales_by_category(s), marts.sales_by_country(s), marts.sales_by_month(s)):
        assert mart.agg(F.sum("total_vendido")).first()[0] == revenue
    assert marts.sales_kpis(s).first()["ingresos_totales"] == revenue
    s.unpersist()


def test_dense_row_index_is_a_bijection(spark, tiny):
    from lakeops.plans.sales import dense_row_index

    out = dense_row_index(spark, tiny)
    n = out.count()
    stats = out.agg(F.min("rn"), F.max("rn"), F.count_distinct("rn")).first()
    assert tuple(stats) == (1, n, n)
    ordered = [r["id_venta"] for r in out.orderBy("rn").collect()]
    assert ordered == sorted(ordered)


def test_dense_row_index_follows_the_key_order(spark):
    df = spark.createDataFrame([(v % 17, v) for v in range(300)], "k bigint, v bigint")
    out = ordering.dense_row_index(df, ["k", "v"])
    got = [(r["k"], r["v"]) for r in out.orderBy("rn").collect()]
    assert got == sorted(got)
    assert sorted(r["rn"] for r in out.collect()) == list(range(1, 301))


def test_csv_round_trip_keeps_nulls_empties_and_padding(spark, tiny):
    from lakeops.plans.sales import ingest_csv

    back = ingest_csv(spark, tiny)
    source = spark.read.parquet(f"{tiny}/pos_feed.parquet")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_export_bi_csv_writes_plain_decimals(spark, tiny):
    from lakeops.plans.sales import export_bi_csv

    values = [r["total_vendido"] for r in export_bi_csv(spark, tiny).collect()]
    assert values and all("E" not in v and len(v.split(".")[1]) == 2 for v in values)


def test_number_words_are_not_numbers(spark):
    from lakeops.functions import to_double, to_truncated_int

    df = spark.createDataFrame([("NaN",), ("Infinity",), (" 12.5 ",), ("1e2",), ("-.5",), ("1,0",), ("",)], "s string")
    out = [tuple(r) for r in df.select(to_double("s"), to_truncated_int("s")).collect()]
    assert out == [(None, None), (None, None), (12.5, 12), (100.0, 100), (-0.5, 0), (None, None), (None, None)]


def test_silver_from_bronze_equals_silver_from_feeds(spark, tiny):
    from lakeops.plans.sales import bronze_ingest_to, silver, silver_from_bronze
    from lakeops.session import fresh_dir

    root = fresh_dir(spark, "test/lakehouse")
    bronze_ingest_to(spark, tiny, root).collect()
    a = silver_from_bronze(spark, root)
    b = silver(spark, tiny)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_month_close_equals_silver_of_what_had_landed(spark, tiny):
    pos, web, fleet = (read_table(spark, tiny, n) for n in ("pos_feed", "web_feed", "fleet_feed"))
    report = {(r.anio, r.mes): r for r in sales.month_close_restatement(pos, web, fleet).collect()}
    for year, month, close in ((2025, 2, "2025-03-01"), (2025, 12, "2026-01-01")):
        then = sales.silver_sales(pos.filter(F.col("loaded_at") < close), web.filter(F.col("received_at") < close), fleet)
        for silver, count, total in ((then, "ventas_cierre", "total_cierre"), (sales.silver_sales(pos, web, fleet), "ventas_actual", "total_actual")):
            expected = silver.filter((F.col("anio") == year) & (F.col("mes") == month)).agg(F.count("id_venta"), F.sum("total_venta")).first()
            assert (report[year, month][count], report[year, month][total]) == tuple(expected)


def test_feed_quality_counts_every_record_once(spark, tiny):
    report = jobs.feed_quality_report(spark, tiny).collect()
    assert [r.fuente for r in sorted(report)] == ["csv", "json", "xml"]
    assert all(r.leidas == sum(r[2:]) for r in report)
    survivors = {r.fuente: r.filas for r in jobs.rows_by_source(spark, tiny).collect()}
    assert {r.fuente: r.vigentes for r in report if r.vigentes} == survivors


def test_copies_of_a_sale_are_merged_with_every_column_once(spark):
    empty = spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in sales.SALE_TYPES.items()))
    fields = empty.select(sales.preferred_copy().alias("copy")).schema["copy"].dataType.fieldNames()
    assert sorted(["id_venta", *[f for f in fields if not f.startswith("k_")]]) == sorted(sales.SALE_COLUMNS)
