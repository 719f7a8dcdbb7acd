"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into three segments. Each segment is decoded with the perfect binary Golay code
of 23 bits to the index of its nearest codeword and, where that is three bits away, also to those of
the five codewords four bits away. Two segments that differ in one bit then always share an index
that is nearest for one of them. Four differing bits spread over three segments in one of two ways:

* two segments differ in at most one bit each: both pairs of indices meet in one key;
* one segment is equal and the others differ in two bits each: the equal segment and an equal third
  of the next one are the key.

So every pair within four bits shares a key, and pairs that share a key are compared exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import map_batches, texts, written
from lakeops.llm.components import connected_components

MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEED = 42
DENSE = 48  # groups with more fingerprints are searched from one linked member to the next


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; a text without words has 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(p, SEED) for p in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(block.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, the 64 bits as a signed number) of every row of ``docs``."""

    def make():
        def work(batch):
            prints = np.array([fingerprint(t, shingle) for t in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make, "doc_id long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndromes: the words as polynomials modulo the generator."""
    out = words.copy()
    for bit in range(22, 10, -1):
        out ^= np.where(out >> bit & 1, GENERATOR << (bit - 11), 0)
    return out


class GolayIndex:
    """Codeword indices near 23-bit words."""

    def __init__(self) -> None:
        self.nearest = np.zeros(2048, np.int64)
        self.fourth = np.full((2048, 5), -1, np.int64)
        for weight in (1, 2, 3):
            errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
            self.nearest[_remainder(errors)] = errors
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), 4)])
        at = _remainder(errors)
        order = np.argsort(at, kind="stable")
        self.fourth[at[order].reshape(-1, 5)[:, 0]] = errors[order].reshape(-1, 5)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest index of each word, and up to five more (-1: none)."""
        at = _remainder(words)
        more = self.fourth[at]
        return (words ^ self.nearest[at]) >> 11, np.where(more < 0, -1, (words[:, None] ^ more) >> 11)


def search_keys(prints: np.ndarray, golay: GolayIndex) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints and the position of each key's fingerprint."""
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [golay.of(p) for p in parts]
    rows, keys, own = np.arange(len(prints)), [], []

    def add(kind: int, key: np.ndarray, keep: np.ndarray | None = None) -> None:
        keys.append((kind << 48 | key) if keep is None else (kind << 48 | key)[keep])
        own.append(rows if keep is None else rows[keep])

    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        (one, more_one), (two, more_two) = near[i], near[j]
        add(kind, one << 12 | two)
        for k in range(5):
            add(kind, one << 12 | more_two[:, k], more_two[:, k] >= 0)
            add(kind, more_one[:, k] << 12 | two, more_one[:, k] >= 0)
    for i in range(3):
        following = parts[(i + 1) % 3]
        for third in range(3):
            add(3 + 3 * i + third, parts[i] << 8 | (following >> (7 * third) & (255 if third == 2 else 127)))
    return np.concatenate(keys), np.concatenate(own)


def _links(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same members as all pairs within MAX_BITS under one key would; the rows
    are sorted by key."""
    left, right = [], []
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    dense = sizes > DENSE
    for start, size in zip(starts[dense].tolist(), sizes[dense].tolist(), strict=True):
        rest = np.arange(start, start + size)
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                near = np.bitwise_count(prints[rest] ^ prints[at]) <= MAX_BITS
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), ids[at]))
                    right.append(ids[found])
                    reached += found.tolist()
    after = np.repeat(np.where(dense, 0, starts + sizes), sizes)  # the end of each row's group
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < after[at]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= MAX_BITS]
        left.append(ids[near])
        right.append(ids[near + step])
        step += 1
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct ``fingerprint`` values within MAX_BITS of each
    other: for each search key as many as join its linked members, not all their pairs."""

    def expand():
        golay = GolayIndex()

        def work(batch):
            bits = batch.column(1).to_numpy(zero_copy_only=False)
            for at in range(0, len(bits), 4096):
                keys, own = search_keys(bits[at : at + 4096].view(np.uint64), golay)
                rows = pa.array(own + at)
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(0).take(rows), batch.column(1).take(rows)], ["key", "id", "fingerprint"])

        return work

    def link(batches):
        def found(columns):
            a, b = _links(columns[0], columns[2].view(np.uint64), columns[1])
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns, strict=True)]
            if len(held[0]):
                cut = np.searchsorted(held[0], held[0][-1])  # the last key may go on in the next batch
                yield found([h[:cut] for h in held])
                held = [h[cut:] for h in held]
        yield found(held)

    keyed = map_batches(prints.select("id", "fingerprint"), expand, "key long, id long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most MAX_BITS differing bits reach.
    Texts that are null, empty or blank have fingerprint 0 and link like any other. Equal
    fingerprints are one node of the graph, so a text that is copied many times costs one search.
    Rows without a ``doc_id`` keep null ids and link to nothing; repeated ids keep their rows.
    Other columns are ignored; an empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    nodes = written(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    # Rows that repeat a doc_id with another text share an id: their fingerprints are linked through it.
    shared = (
        prints.where("doc_id is not null").groupBy("doc_id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low != high").select("doc_id")
    )
    same_row = prints.join(shared, "doc_id").join(nodes, "fingerprint").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(near_links(nodes).unionByName(same_row))
    ends = nodes.join(groups, nodes.id == groups.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    joined = prints.join(ends, "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
