"""Cases where a near miss gives a wrong answer: null and very large accounts, rounding once, strict
lines, exact tags, deep plans."""

from __future__ import annotations

import datetime as dt
import json

from lakeops.functions.numeric import pct
from lakeops.operators import health, tables, workload
from lakeops.sources.feeds import parse_fleet_xml, parse_web_lines

from .conftest import rows


def test_percentages_round_once(spark):
    df = spark.createDataFrame([(123449996, 10**9), (1, 8), (5, 0), (-1, 8)], "a long, b long")
    assert [str(r[0]) for r in df.select(pct("a", "b")).collect()] == ["12.34", "12.50", "None", "-12.50"]


def test_only_one_json_object_is_a_web_line(spark):
    lines = ['{"id_venta":1}{"id_venta":2}', "{'id_venta':3}", '{"id_venta":4}', '{"id_venta":5},{"id_venta":6}', '{"id_venta":7,"cantidad":2.7}']
    df = spark.createDataFrame([(i, None, t) for i, t in enumerate(lines)], "record_id long, received_at timestamp, line string")
    got = rows(parse_web_lines(df).select("record_id", "parsed", "cantidad"), "record_id")
    assert got == [(0, False, None), (1, False, None), (2, True, None), (3, False, None), (4, True, None)]


def test_secret_tags_match_exactly_and_the_key_stays_out_of_the_plan(spark):
    df = spark.createDataFrame([(1, bytearray(b"a"), "plain"), (2, bytearray(b"a"), " PLAIN ")], "id long, password_ciphertext binary, password_algo string")
    out = health.decrypt_secrets(df, b"k" * 32)
    assert rows(out, "id") == [(1, "a"), (2, None)]
    plan = out._jdf.queryExecution().toString()
    assert "kkkk" not in plan and "6B6B6B" not in plan.upper()


def test_deep_plans_are_searched(spark):
    deep = '{"Plans":[' * 20_000 + '{"Index Name":"ix"}' + "]}" * 20_000
    assert workload._first_index_name('{"Plan":' + deep + "}") == "ix"
    assert workload._first_index_name('{"Plan":' + deep) is None
    for text in ('{"a":[1,{"b":null}],"c":"x"}', "[]", "{}", '[[],{"a":{}}]'):
        assert workload._deep_json(text) == json.loads(text)


def test_a_new_key_is_inserted_once(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    source = spark.createDataFrame([(2, "c"), (2, "b"), (1, "z")], "id long, v string")
    assert rows(tables.insert_if_absent(target, source, ["id"]), "id") == [(1, "a", False), (2, "b", True)]


def test_the_parser_decides_what_one_venta_element_is(spark):
    """Records made up for the test: the first five are one well-formed element each, the others are not."""
    good = [
        "<venta/>", "<venta><id_venta>2</id_venta></venta >", "<!-- a <venta> --><venta><id_venta>3</id_venta></venta>",
        "<?xml version='1.0'?>\n<venta a='1'><id_venta>4</id_venta><lat>1,5</lat></venta>\n", "<venta><id_venta>5</id_venta><pais> a &amp; b </pais></venta>",
    ]
    one = "<venta><id_venta>1</id_venta></venta>"
    bad = [one + "<x/>", one + "tail", one + one, "<x/>", "", "text", None, "<venta><id_venta>1</venta>", "<venta><id_venta>1</id_venta>", one + "</fleet-record><fleet-record>"]
    df = spark.createDataFrame([(i, "f", t) for i, t in enumerate(good + bad)], "record_id long, src_file string, xml string")
    got = rows(parse_fleet_xml(df).select("parsed", "id_venta", "pais", "bad_number", "record_id"), "record_id")
    ids = [(None, None, False), (2, None, False), (3, None, False), (4, None, True), (5, "a & b", False)]
    assert [r[:4] for r in got] == [(True, *r) for r in ids] + [(False, None, None, False)] * len(bad)


def test_health_percentages_round_once(spark):
    """876,550,004 hits and 123,449,996 reads are 12.3449996 %; 26,214 bytes are 0.02499962 MB."""
    schema = "sample_id long, db_id long, blks_hit long, blks_read long, idle_tx long, max_conn long, conn_count long, disk_bytes long, collect_error string"
    data = [(1, 1, 876_550_004, 123_449_996, 1, 8, 120, 26_214, None), (2, 1, 0, 0, 1, 0, 1, 26_215, None), (3, 1, *[None] * 6, "timeout")]
    got = rows(health.health_metrics(spark.createDataFrame(data, schema)), "sample_id")
    want = [["12.34", "12.50", "100.00", "0.02"], ["0.00", "0.00", "0.00", "0.03"], ["None"] * 4]
    assert [[str(v) for v in r[2:]] for r in got] == want
