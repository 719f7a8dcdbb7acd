"""Prepares a corpus of documents for training: each stage filters or rewrites what the one before kept.

Toxic documents go, one document of each near-duplicate group stays, documents that contain benchmark
items go, personal data is masked, and the remaining texts become token ids. Every stage is written as
Parquet to the shared work folder and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm import bpe, decontamination, pii, simhash, toxicity
from lakeops.llm.batches import written
from lakeops.llm.queries import held_out
from lakeops.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = held_out(read_table(spark, sf_dir, "labels")).where("not held_out")
    lexicon = toxicity.learn_lexicon(docs, labels)
    return docs.where(toxicity.toxicity_scores(docs, lexicon) < toxicity.THRESHOLD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate group the document with the smallest id; rows without an id stay."""
    found = simhash.near_duplicates(docs, shingle=4)
    return docs.join(found.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and their length counted anew."""
    masked = docs.withColumn("text", pii.masked_text(docs["text"], pii.learn_weights(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of all documents."""
    content = bpe.tokenizer_file(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encoded_documents(docs, content).select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_leaks),
    ("personal data", without_personal_data),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents that pass the stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
