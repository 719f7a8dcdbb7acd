"""Typed reading of the three raw sales feeds.

* shop CSV rows (``pos_feed``) are already columns, with numeric fields kept as text;
* web rows carry one JSON object per line;
* fleet rows carry one ``<venta>`` XML element each.

Malformed records are flagged (``parsed`` false) rather than failing the job, so they can be
quarantined. Every field is first read as text and then converted with ``try_cast``, so a value
that does not fit its type becomes null without rejecting the whole record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeops.functions import strip_blanks, to_double, to_long

CORRUPT = "_corrupt_record"

# Web sale keys and the types they are read as (cupon appears only on some lines).
WEB_FIELDS = [
    ("id_venta", "bigint"),
    ("fecha", "string"),
    ("id_cliente", "bigint"),
    ("pais", "string"),
    ("producto", "string"),
    ("categoria", "string"),
    ("cantidad", "bigint"),
    ("precio_unitario", "double"),
    ("canal", "string"),
    ("metodo_pago", "string"),
    ("monto", "double"),
    ("evento", "string"),
    ("user_agent", "string"),
    ("cupon", "string"),
]

# Children of a fleet <venta> element and their types.
FLEET_FIELDS = [
    ("id_venta", "bigint"),
    ("fecha", "string"),
    ("id_cliente", "bigint"),
    ("pais", "string"),
    ("producto", "string"),
    ("categoria", "string"),
    ("cantidad", "bigint"),
    ("precio_unitario", "double"),
    ("monto", "double"),
    ("vehiculo_id", "string"),
    ("lat", "double"),
    ("lon", "double"),
]

_FLEET_WHOLE = {"id_venta", "id_cliente", "cantidad"}


def _text_schema(fields) -> T.StructType:
    return T.StructType(
        [T.StructField(n, T.StringType()) for n, _ in fields] + [T.StructField(CORRUPT, T.StringType())]
    )


def _once(parsed: Column) -> Column:
    """Produce the parsed struct through a generator (one element per row) so the optimizer
    cannot copy the parse into every filter and projection above it: each record is parsed once."""
    return F.explode(F.array(parsed))


def _typed(text: Column, type_name: str) -> Column:
    if type_name == "string":
        return text
    if type_name == "bigint":
        return to_long(text)
    return to_double(text)


def parse_web_lines(web_feed: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per web line: ``parsed`` is true when the line is exactly one JSON object; fields of
    unparsed lines are null. Numbers given as quoted text are read as numbers; text that does not
    fit its type is null. With ``keep_text`` the quantity's text is kept as ``text_cantidad``."""
    line = F.col("line")
    shape_ok = strip_blanks(line).startswith("{") & strip_blanks(line).endswith("}")
    # As the only element of a list the line must end where its object ends.
    shape_ok = shape_ok & F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))).eqNullSafe(F.lit(1))
    obj = F.from_json(line, _text_schema(WEB_FIELDS), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})
    staged = web_feed.select("record_id", "received_at", _once(obj).alias("j"), shape_ok.alias("shape_ok"))
    parsed = F.col("j").isNotNull() & F.col(f"j.{CORRUPT}").isNull() & F.col("shape_ok")
    cols = [F.col("record_id"), F.col("received_at"), parsed.alias("parsed")]
    for name, type_name in WEB_FIELDS:
        cols.append(F.when(parsed, _typed(F.col(f"j.{name}"), type_name)).alias(name))
    if keep_text:
        cols.append(F.when(parsed, F.col("j.cantidad")).alias("text_cantidad"))
    return staged.select(*cols)


# Encloses a record, so that whatever stands beside its element shows up in the parse.
ENCLOSING = "fleet-record"


def _enclosed_ventas(xml: Column) -> Column:
    """The record's ``venta`` elements and, beside them, other elements and text."""
    declared = F.regexp_replace(xml, r"^\s*<\?xml[^>]*\?>", "")
    venta = T.StructType([f for f in _text_schema(FLEET_FIELDS) if f.name != CORRUPT])
    schema = T.StructType().add("venta", T.ArrayType(venta)).add("other", T.ArrayType(T.StringType())).add("_VALUE", "string").add(CORRUPT, "string")
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "true", "wildcardColName": "other"}
    return F.from_xml(F.concat(F.lit(f"<{ENCLOSING}>"), declared, F.lit(f"</{ENCLOSING}>")), schema, opts)


def parse_fleet_xml(fleet_feed: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per fleet record: ``parsed`` is false unless the text is one well-formed ``<venta>``
    element. Child text is trimmed with entities decoded; a number with a decimal comma is null and
    sets ``bad_number``. With ``keep_text`` the trimmed text of the numeric children is kept as
    ``text_<name>`` for readers with other number rules."""
    xml = F.col("xml")
    whole = ~xml.contains(f"</{ENCLOSING}")
    staged = fleet_feed.select("record_id", "src_file", _once(_enclosed_ventas(xml)).alias("all"), whole.alias("whole"))
    alone = (F.size("all.venta") == 1) & F.col("all.other").isNull() & F.col("all._VALUE").isNull() & F.col(f"all.{CORRUPT}").isNull()
    parsed = F.coalesce(F.col("whole") & alone, F.lit(False))
    staged = staged.withColumn("x", F.get("all.venta", F.lit(0)))
    typed = []
    bad = []
    for name, type_name in FLEET_FIELDS:
        text = F.trim(F.col(f"x.{name}"))
        value = _typed(text, type_name)
        typed.append(F.when(parsed, value).alias(name))
        if type_name != "string":
            bad.append(text.isNotNull() & value.isNull())
    bad_number = parsed & (F.greatest(*[b.cast("int") for b in bad]) > 0)
    texts = []
    if keep_text:
        texts = [F.when(parsed, F.trim(F.col(f"x.{n}"))).alias(f"text_{n}") for n, t in FLEET_FIELDS if t != "string"]
    return staged.select(
        F.col("record_id"), F.col("src_file"), parsed.alias("parsed"), bad_number.alias("bad_number"), *typed, *texts
    )
