"""The operators over the tables of a data folder: each function takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm import bpe, decontamination, host_reputation, periodic_runs, pii, quality_rules, repeated_passages, shingle_join, simhash, toxicity
from lakeops.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and component of similar texts of every document."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item and the share found."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontamination.contained_items(docs, items)


def held_out(labels: DataFrame) -> DataFrame:
    """``labels`` with a column that marks the quarter that is kept for measuring models."""
    return labels.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, by a lexicon learned from labelled ones."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(docs, held_out(labels).where("not held_out"))
    scored = held_out(docs.select("doc_id", toxicity.toxicity_scores(docs, lexicon).alias("score")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's BPE token ids, and the digest of the text they decode to.

    ``tokenizer`` is the path of a byte-level BPE file; by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    docs = read_table(spark, data_dir, "documents")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.encoded_documents(docs, bpe.tokenizer_file(docs, path))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of what fixed patterns find, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = pii.private_spans(docs, pii.learn_weights(docs))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)).cast("long") for kind in pii.KINDS]
    counts = [(F.size(kinds) - n).alias(f"n_{kind}") for n, kind in zip(counts, pii.KINDS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


#: Hosts and paths with a fixed verdict.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page: by rule, else by its host's share of pages labelled as low quality.

    A page has the labels of the document with its number."""
    pages, labels = (read_table(spark, data_dir, t) for t in ("pages", "labels"))
    outcomes = labels.select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return host_reputation.judged_pages(pages, outcomes, URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality_rules.rated_documents(read_table(spark, data_dir, "documents")).drop("clean_text")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what is left."""
    found = repeated_passages.without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests of all runs
    and of the text without repetitions."""
    found = periodic_runs.periodic_runs(docs)
    more = "r.length * best.period > best.length * r.period"  # more periods, compared exactly
    best = F.expr(f"reduce(runs, get(runs, 0), (best, r) -> if({more}, r, best))")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
