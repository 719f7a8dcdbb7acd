"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and digits or symbols used as
letters become the Latin letters they stand for. Lexicon terms are beginnings of words, matched by an
Aho-Corasick automaton. Matches inside exception phrases don't count. The weights of all matches are
added and divided by the square root of the number of words, so a long text needs more matches.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import map_batches, texts, written
from lakeops.llm.words import plain_words

THRESHOLD = 0.3
SAMPLE = 20_000  # labelled documents that the lexicon is learned from, at most
CANDIDATES = 4_000  # terms considered for the lexicon
TERM_LENGTHS = range(3, 9)
LEAST_WEIGHT = 3.0
LEAST_DOCUMENTS = 3
COMMON_SHARE = 0.02  # a term in so many of the toxic documents stays beside other terms
#: Harmless phrases with words that are often in a lexicon.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "white trash bag")
#: Cyrillic and Greek letters that look like Latin ones, then digits and symbols used as letters.
LOOKALIKES = ("аеорсухіјѕһԁԛԝκονραιτυχ" + "013457@$", "aeopcyxijshdqwkovpaituxoieastas")


def folded_words(text: Column) -> Column:
    """Plain words after folding look-alike letters, digits and symbols; null becomes empty."""
    return plain_words(F.translate(F.lower(F.coalesce(text.cast("string"), F.lit(""))), *LOOKALIKES))


def _terms(text: str) -> set[str]:
    return {w[:k] for w in set(text.split()) for k in TERM_LENGTHS if k <= len(w)}


def _signature(text: str) -> int:
    """The least hash of the text's three-word shingles: nearly always equal for texts that are nearly equal."""
    words = text.split()
    shingles = map(" ".join, zip(words, words[1:], words[2:], strict=False))
    return min((xxhash.xxh64_intdigest(s) for s in shingles), default=xxhash.xxh64_intdigest(text)) >> 1


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Terms and weights that tell toxic documents from others.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and unknown ids teach nothing. At
    most ``sample`` labelled documents are used, chosen by a hash of their id. Of documents that are
    almost the same one is used, so that copies don't make their words look typical. Without toxic
    or without other documents the lexicon is empty.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts_of = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id").select("toxic", folded_words(F.col("text")).alias("words"))

    def sign():
        def work(batch):
            marks = [_signature(t) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.int64())], ["toxic", "words", "mark"])

        return work

    signed = map_batches(texts_of.select(F.col("toxic").cast("int"), "words"), sign, "toxic int, words string, mark long")
    # The first of them in text order, so that the order of the rows doesn't matter.
    first = signed.groupBy("mark").agg(F.min(F.struct("words", "toxic")).alias("first"))
    taught = written(first.select("first.toxic", "first.words"), "toxicity-sample")

    def count():
        def work(batch):
            toxic, other = Counter(), Counter()
            for label, words in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                (toxic if label else other).update(_terms(words))
            terms = list(toxic.keys() | other.keys())
            counts = [pa.array([c[t] for t in terms], pa.int64()) for c in (toxic, other)]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], ["term", "toxic", "other"])

        return work

    sizes = {bool(r.toxic): r["count"] for r in taught.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_other:
        return {}
    counted = map_batches(taught, count, "term string, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    rated = counted.where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
    order = [(F.col("toxic") * F.col("weight")).desc(), F.length("term").desc(), "term"]
    candidates = {r.term: r.weight for r in rated.orderBy(*order).limit(CANDIDATES).collect()}

    def hold():
        def work(batch):
            held = [sorted(_terms(t) & candidates.keys()) for t in texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.string()))], ["terms"])

        return work

    held = defaultdict(set)
    for i, row in enumerate(map_batches(taught.where("toxic = 1").select("words"), hold, "terms array<string>").collect()):
        for term in row.terms:
            held[term].add(i)
    lexicon: dict[str, float] = {}
    explained: set[int] = set()
    for term, value in candidates.items():
        if any(term.startswith(t) or t.startswith(term) for t in lexicon):
            continue
        if len(held[term] - explained) >= LEAST_DOCUMENTS or len(held[term]) >= max(LEAST_DOCUMENTS, COMMON_SHARE * n_toxic):
            lexicon[term] = value
            explained |= held[term]
    return lexicon


class Matcher:
    """Scores of folded texts by an automaton of the lexicon's terms and the exception phrases."""

    def __init__(self, lexicon: dict[str, float], exceptions: Sequence[str]) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            self.automaton.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        self.automaton.make_automaton()

    def score(self, words: str) -> float:
        if not words or not len(self.automaton):
            return 0.0
        padded, found, excused = f" {words} ", [], []
        for end, (length, weight) in self.automaton.iter(padded):
            (found if weight else excused).append((end - length + 1, end, weight))
        # Matches come by their end, so of the exceptions that end at or after a match the least start decides.
        total, least, k = 0.0, len(padded), len(excused)
        for a, b, w in reversed(found):
            while k and excused[k - 1][1] >= b:
                k -= 1
                least = min(least, excused[k][0])
            total += 0.0 if least <= a else w
        return 1 - math.exp(-total / math.sqrt(padded.count(" ") - 1))


def toxicity_scores(docs: DataFrame, lexicon: dict[str, float], exceptions: Sequence[str] = EXCEPTIONS) -> Column:
    """Column with the toxicity score, 0 to 1, of the column ``text`` of ``docs``.

    Null, empty and blank texts score 0, and so does every text under an empty lexicon.
    """
    phrases = tuple(exceptions)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon, phrases)
        for words in batches:
            yield pa.array(np.array([matcher.score(t) for t in texts(words)], np.float64))

    return F.arrow_udf(score, "double")(folded_words(docs["text"]))
