"""Documents that hold items of a benchmark, found by size-partitioned MinHash containment search.

An item is contained in a document if at least CONTAINMENT of its distinct five-word shingles occur
there; the length of the document does not matter. Items are partitioned by their number of shingles.
Each partition has a MinHash sketch size: one more than the shingles that a containing document may
lack. So every containing document holds a sketch hash, and only documents that do are compared with
the item, shingle by shingle.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import blocks, map_batches, texts
from lakeops.llm.words import ShingleHasher, plain_words

SHINGLE = 5
CONTAINMENT = 0.8
ITEMS_A_PASS = 20_000  # items that travel with the tasks at once; more items take more passes
BLOCK_BYTES = 1 << 21


def _shingles(words: list[str], n: int) -> set[str]:
    return set(map(" ".join, zip(*(words[i:] for i in range(n)), strict=False)))


class ItemIndex:
    """Sketches of a bounded set of items, and their shingles for the exact comparison."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items, self.sketches, hasher = [], {}, ShingleHasher()
        found: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = text.split()
            n = min(SHINGLE, len(words))
            if not n:
                continue
            own = _shingles(words, n)
            hashes = np.unique(hasher.shingles(*hasher.words([text.encode()]), n)[0])
            largest = (1 << len(own).bit_length()) - 1  # shingles of the partition's largest item
            lacking = int((1 - CONTAINMENT) * largest + 1e-9)
            for h in hashes[: lacking + 1].tolist():
                found[n][h].append(len(self.items))
            self.items.append((item_id, n, own))
        for n, by_hash in found.items():
            hashes = np.array(sorted(by_hash), np.uint64)
            first = np.zeros(1 << 16, bool)
            first[hashes >> np.uint64(48)] = True
            self.sketches[n] = (hashes, first, [by_hash[h] for h in hashes.tolist()])

    def search(self, documents: list[str]):
        """(document number, item id, shared shingles, item's shingles) of all contained items."""
        hasher, encoded = ShingleHasher(), [d.encode("utf-8", "replace") for d in documents]
        for start, end in blocks(np.array([len(t) for t in encoded]), BLOCK_BYTES):
            hashes, owner = hasher.words(encoded[start:end])
            near: dict[int, set[int]] = defaultdict(set)
            for n, (sketch, first, members) in self.sketches.items():
                got, own = hasher.shingles(hashes, owner, n)
                hit = np.flatnonzero(first[got >> np.uint64(48)])
                at = np.minimum(np.searchsorted(sketch, got[hit]), len(sketch) - 1)
                same = sketch[at] == got[hit]
                for d, k in set(zip(own[hit[same]].tolist(), at[same].tolist(), strict=True)):
                    near[d].update(members[k])
            for d, candidates in near.items():
                words, shingles = documents[start + d].split(), {}
                for i in sorted(candidates):
                    item_id, n, own_shingles = self.items[i]
                    if n not in shingles:
                        shingles[n] = _shingles(words, n)
                    shared = len(own_shingles & shingles[n])
                    if shared >= CONTAINMENT * len(own_shingles) - 1e-9:
                        yield start + d, item_id, shared, len(own_shingles)


def _passes(items: DataFrame):
    """The items in sets of about ITEMS_A_PASS, each small enough to travel with the tasks."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), plain_words(F.col("text")).alias("text")).where("text != ''").distinct()
    n = max(1, -(-rows.count() // ITEMS_A_PASS))
    for part in range(n):
        yield [(r.item_id, r.text) for r in rows.where(F.expr(f"pmod(xxhash64(text), {n}) = {part}")).collect()]


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared`` and ``shingles`` (distinct, of the item) and
    ``containment`` for every document and item that it contains.

    Words are compared in lower case without punctuation. Items of fewer than five words are one
    shingle of all their words; null, empty and blank items and documents match nothing. Repeated
    rows of either table repeat nothing among items but give a row for each document row. Null ids
    stay null. Other columns are ignored; empty tables give an empty result.
    """
    schema = "doc_id long, item_id long, shared long, shingles long"
    source = docs.select(F.col("doc_id").cast("long"), plain_words(F.col("text")).alias("text"))
    found = None
    for rows in _passes(items):

        def make(rows=rows):
            index = ItemIndex(rows)

            def work(batch):
                hits = list(index.search(texts(batch.column(1))))
                at = pa.array([h[0] for h in hits], pa.int64())
                columns = [batch.column(0).take(at), *(pa.array([h[k] for h in hits], pa.int64()) for k in (1, 2, 3))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "shared", "shingles"])

            return work

        one = map_batches(source, make, schema)
        found = one if found is None else found.unionByName(one)
    return found.withColumn("containment", F.col("shared") / F.col("shingles"))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text contains none of the items."""
    kept = docs
    for rows in _passes(items):

        def make(rows=rows):
            index = ItemIndex(rows)

            def work(batch):
                mask = np.ones(batch.num_rows, bool)
                mask[[h[0] for h in index.search(texts(batch.column(batch.num_columns - 1)))]] = False
                yield pa.RecordBatch.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1]).filter(pa.array(mask))

            return work

        kept = map_batches(kept.select("*", plain_words(kept["text"]).alias("plain words of the text")), make, docs.schema)
    return kept
