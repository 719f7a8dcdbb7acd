"""Fills in web captures that only say "not modified", from the latest earlier full response.

Responses are found by an as-of join on the canonical URL. Time is cut into slices: the latest response
before a slice comes from one row for each URL and slice, so the captures of an often fetched URL are
spread over many tasks. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 86_400
#: Headers that describe the stored body or one connection; a "not modified" answer can't change them.
BODY_HEADERS = ("connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """The URL with lower-case scheme and host, without default port and fragment, with a path."""
    clean = F.regexp_replace(F.trim(url), "#.*$", "")
    start = F.lower(F.regexp_extract(clean, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(clean, F.length(start) + 1)
    host = F.regexp_replace(F.regexp_replace(start, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(host, F.when((start != "") & ~rest.startswith("/"), "/").otherwise(""), rest)


def resolved_revisits(captures: DataFrame) -> DataFrame:
    """``record_id``, ``url`` (canonical), ``source_id``, ``status`` and ``headers`` of every revisit.

    ``captures`` has ``record_id``, ``url``, ``fetched_at``, ``kind`` (response or revisit), ``etag``,
    ``last_modified``, ``digest`` and ``headers`` (a map with lower-case names). ``source_id`` is the latest
    full response of the URL before the revisit; of equal times the smaller id is earlier. ``status`` is

    * ``resolved``: a validator that both have is equal and none differs; ``headers`` are the response's,
      replaced by those of the revisit that it may change;
    * ``changed``: a validator differs; ``unverified``: they have none in common; ``missing``: there is no
      earlier response. ``headers`` are then the revisit's own.

    Rows without URL or time find nothing. Repeated revisits keep their rows. Other columns are ignored.
    """
    own = captures.select("record_id", canonical_url(F.col("url")).alias("url"), "fetched_at", "kind", "etag", "last_modified", "digest", "headers")
    own = own.withColumn("slice", F.floor(F.unix_micros("fetched_at") / (SLICE_SECONDS * 1_000_000)))
    full = F.struct("fetched_at", "record_id")
    is_full = (F.col("kind") == "response") & F.col("url").isNotNull() & F.col("fetched_at").isNotNull()
    in_slice = Window.partitionBy("url", "slice").orderBy("fetched_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = own.where("url is not null and slice is not null").groupBy("url", "slice").agg(F.max(F.when(is_full, full)).alias("latest"))
    before = slices.select("url", "slice", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    within = own.withColumn("within", F.last(F.when(is_full, full), ignorenulls=True).over(in_slice)).where("kind = 'revisit'")
    found = within.join(before, ["url", "slice"], "left").withColumn("source_id", F.when(F.col("url").isNotNull() & F.col("slice").isNotNull(), F.coalesce("within", "before")["record_id"]))
    validators = ("etag", "last_modified", "digest")
    sources = own.where(is_full).groupBy(F.col("record_id").alias("source_id")).agg(F.min(F.struct(*validators)).alias("old"), F.min_by("headers", F.struct(*validators)).alias("old_headers"))
    joined = found.join(sources, "source_id", "left")
    plain = {v: (F.regexp_replace(v, "^W/", ""), F.regexp_replace(F.col("old")[v], "^W/", "")) for v in validators}
    differs, agrees = F.lit(False), F.lit(False)
    for new, old in plain.values():
        differs, agrees = differs | F.coalesce(new != old, F.lit(False)), agrees | F.coalesce(new == old, F.lit(False))
    status = F.when(F.col("source_id").isNull(), "missing").when(differs, "changed").when(agrees, "resolved").otherwise("unverified")
    none = F.create_map().cast("map<string,string>")
    new_headers = F.map_filter(F.coalesce("headers", none), lambda k, _: ~k.isin(*BODY_HEADERS))
    merged = F.map_concat(F.map_filter(F.coalesce("old_headers", none), lambda k, _: ~F.map_contains_key(new_headers, k)), new_headers)
    return joined.select("record_id", "url", "source_id", status.alias("status"), F.when(status == "resolved", merged).otherwise(F.col("headers")).alias("headers"))
