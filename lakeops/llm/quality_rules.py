"""Quality of documents by fixed text rules and by how much of them is boilerplate.

A line is boilerplate if many different documents of one source hold it. Documents with exactly the same
text count once: their lines repeat because the whole text does, and that is no fault of the line.
Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import written

LEAST_WORDS = 10
REPEAT_PERCENT = 20  # words in repeated windows, of all words, at most
WINDOW = 5
LINE_DOCUMENTS = 20  # different documents that may share a line, in a source of any size
DEPLETED = 0.2  # share of words outside boilerplate that a document needs

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that occur at least twice in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(found: Column) -> Column:
        same = F.filter(found, lambda x, k: x["h"].eqNullSafe(F.get(found, k - 1)["h"]) | x["h"].eqNullSafe(F.get(found, k + 1)["h"]))
        return _let(F.array_sort(F.transform(same, lambda x: x["at"])), covered)

    def search(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(placed, repeats))

    def windows(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(w, i + k) for k in range(1, WINDOW))))

    return _let(_let(words, windows), search)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def _normal(line: Column) -> Column:
    """Lines are compared in lower case, with any number for a number and single blanks."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"\s+", " ")))


def _boilerplate(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept_share`` of words and ``boilerplate`` (hashes of lines) of documents with text."""
    docs = docs.withColumn("source", F.xxhash64("source"))  # never null, so that joins match
    lined = docs.select("doc_id", "source", F.xxhash64("text").alias("content"), _lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    hashed = lined.select("doc_id", "source", "content", F.transform("lines", lambda line: F.struct(_normal(line).alias("line"), F.size(F.split(F.trim(line), r"\s+")).alias("words"))).alias("lines"))
    named = hashed.select("doc_id", "source", "content", F.explode("lines").alias("x"))
    lines = written(named.select("doc_id", "source", "content", "x.line", "x.words"), "lines")
    counts = lines.groupBy("source", "line").agg(F.count_distinct("content").alias("documents"))
    frequent = counts.where(F.col("documents") > LINE_DOCUMENTS).select("source", "line", F.lit(True).alias("frequent"))
    marked = lines.join(frequent, ["source", "line"], "left").select("doc_id", "words", F.when(F.col("frequent"), F.col("line")).alias("line"))
    return marked.groupBy("doc_id").agg(
        (F.sum(F.when(F.col("line").isNull(), F.col("words")).otherwise(0)) / F.sum("words")).alias("kept_share"),
        F.collect_set("line").alias("boilerplate"),
    )


def rated_documents(docs: DataFrame) -> DataFrame:
    """Counts, verdict and text without boilerplate of every document.

    Columns: ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one) and ``n_repeat_words`` (words in repeated five-word windows); ``base_failed`` (too few
    words or too many repeated); ``kept_share`` of the words after boilerplate lines are removed;
    ``kept`` (not failed and not depleted); ``clean_text``.

    Null and empty texts have no words, fail and keep all of nothing. Rows without ``doc_id`` are rated
    by the fixed rules alone. Repeated ids are rated for boilerplate together. A null source is a source
    of its own. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "source", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words, lines = F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), _lines(F.col("text"))
    counted = docs.select(
        "doc_id",
        "text",
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("repeated"))).alias("words"),
        F.length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("words.n") < LEAST_WORDS) | (100 * F.col("words.repeated") > REPEAT_PERCENT * F.col("words.n"))
    share = F.coalesce("kept_share", F.lit(1.0))
    kept_lines = F.filter(F.split("text", "\n", -1), lambda line: ~F.coalesce(F.array_contains("boilerplate", _normal(line)), F.lit(False)))
    return counted.join(_boilerplate(docs), "doc_id", "left").select(
        "doc_id",
        F.col("words.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"),
        failed.alias("base_failed"),
        share.alias("kept_share"),
        (~failed & (share >= DEPLETED)).alias("kept"),
        F.array_join(kept_lines, "\n").alias("clean_text"),
    )
