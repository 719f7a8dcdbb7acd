"""Documents linked by a Jaccard similarity of 0.8 or more of their word shingles, found by parity sketches.

Each shingle of a document flips one position of a wide bit sketch. A shingle that two documents share
leaves no difference, so the Hamming distance of their sketches is at most the size of the symmetric
difference of their sets, which for linked documents is at most a ninth of both sizes together.

* **Search.** Documents are compared within bands of similar size. The band sets into how many segments
  the sketch is cut: more than linked documents can differ in, so they have equal segments. As most of the wide
  sketch is empty, a segment is kept as the XOR of the hashes of its shingles. Of a document's segments the
  ``limit + SPARE`` smallest are keys, where ``limit`` is the most that a linked document may lack: two
  linked documents then share at least SPARE keys.
* **Crowded keys**, such as those of a passage that very many documents quote, are left out for documents
  that have fewer of them than shared keys are certain. Only documents with more (large groups of near copies)
  are compared in families, block by block, a comparison being one XOR of compact sketches.
* **Check.** Compact sketches reject most candidates; the others are compared by their whole sets. First each document is
  checked against its most central candidate, then only candidates whose documents are not yet connected. Whole sets are
  made from a second reading of the texts, of which only those with candidates are hashed and none is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import blocks, map_batches, written
from lakeops.llm.components import connected_components
from lakeops.llm.words import MIX, ShingleHasher

SHINGLE = 5
SPARE = 8
CROWD = 16  # documents under one key whose pairs are listed; beyond that the key is crowded
BLOCK = 4096  # documents of a family that are compared with as many others in one task
PLAIN = 64  # sets below this size use every shingle as a segment of its own
BLOCK_BYTES = 1 << 19  # text that a task hashes at once
MARKS = 1 << 24  # bits that mark the documents with candidates
BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def most_apart(n: np.ndarray | int, m: np.ndarray | int):
    """The largest symmetric difference of two linked sets of ``n`` and ``m`` shingles."""
    return (n + m) // 9


def shingle_sets(texts: pa.Array, hasher: ShingleHasher) -> list[np.ndarray]:
    """Hashes of the distinct shingles of every text; texts of fewer words have one for all their words."""
    words, owner = hasher.words([(t or b"").lower().translate(BLANKS) for t in texts.to_pylist()])
    n_words = np.bincount(owner, minlength=len(texts))
    found = [hasher.shingles(words, owner, SHINGLE)]
    for n in range(1, SHINGLE):
        short = n_words[owner] == n
        found.append(hasher.shingles(words[short], owner[short], n))
    hashes, owner = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(owner, kind="stable")
    return [np.unique(part) for part in np.split(hashes[order], np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])]


def text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about BLOCK_BYTES of its second column, so that a task's memory does not grow with its texts."""
    for start, end in blocks(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), BLOCK_BYTES):
        yield batch.slice(start, end - start)


def search_keys(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys of a set, and how many of them any linked set has at least."""
    n, keys, certain = len(hashes), [], SPARE
    band = max(0, (n.bit_length() - 1) // 2)
    for b in (band, band - 1) if 4 * n <= 5 * 4**band else (band,):  # near the edge of a band also in the one below
        if b < 0:
            continue
        segments = hashes
        if 4**b >= PLAIN:
            mixed = hashes * MIX
            order = np.argsort(at := (mixed >> np.uint64(32)) * np.uint64(4 ** (b + 1) // 3) >> np.uint64(32))
            segments = np.bitwise_xor.reduceat(mixed[order], np.flatnonzero(np.r_[True, np.diff(at[order]) > 0]))
        size = min(len(segments), n // 4 + SPARE)
        certain = min(certain, size - n // 4)
        keys.append(np.partition(segments, size - 1)[:size] + np.uint64(b))
    return np.concatenate(keys), certain


def sketch(hashes: np.ndarray) -> bytes:
    """Parity of the set's shingles in four to eight bits for each."""
    width = max(64, 4 << len(hashes).bit_length())
    return np.packbits(np.bincount((hashes >> np.uint64(7)) % np.uint64(width), minlength=width) & 1 > 0).tobytes()


def folded(bits: bytes, size: int) -> bytes:
    """The sketch that the same set has in ``size`` bytes."""
    while len(bits) > size:
        half = np.frombuffer(bits, np.uint8).reshape(2, -1)
        bits = (half[0] ^ half[1]).tobytes()
    return bits


def sketcher() -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """A function that gives size, keys and sketch of every document of a batch of ids and texts. Of equal sets
    only the first that it is given has keys; the others name it in ``same_as``."""
    seen: dict[bytes, int] = {}
    hasher = ShingleHasher()

    def work(batch):
        for part in text_blocks(batch):
            rows = []
            for doc_id, hashes in zip(part.column(0).to_pylist(), shingle_sets(part.column(1), hasher), strict=True):
                row = [len(hashes), None, None, None, None]
                if len(hashes) and doc_id is not None:
                    mark = b"".join(int(x).to_bytes(8, "little") for x in (np.bitwise_xor.reduce(hashes), (hashes * (hashes >> np.uint64(32))).sum()))
                    if seen.setdefault(mark, doc_id) != doc_id:
                        row[1] = seen[mark]
                    else:
                        keys, row[2] = search_keys(hashes)
                        row[3:] = keys.view(np.int64), sketch(hashes)
                rows.append(row)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_shingles", "same_as", "certain", "keys", "sketch"])

    return work


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))


def _meetings(batches):
    """Of rows sorted by key: all pairs of ids under one key, or (key, id) where it is crowded."""

    def met(keys, ids):
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        sizes = np.diff(np.r_[starts, len(keys)])
        crowded = np.repeat(sizes > CROWD, sizes)
        left, right = [keys[crowded]], [ids[crowded]]
        after, at, step = np.repeat(np.where(sizes > CROWD, 0, starts + sizes), sizes), np.arange(len(keys)), 1
        while len(at := at[at + step < after[at]]):
            a, b = ids[at], ids[at + step]
            left.append(np.minimum(a, b)[a != b])
            right.append(np.maximum(a, b)[a != b])
            step += 1
        a, b = np.concatenate(left), np.concatenate(right)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.arange(len(a)) < crowded.sum())], ["a", "b", "crowded"])

    held = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]
    for batch in batches:
        keys, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if len(keys):
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut or keys[0] != (held[0][-1][-1] if len(held[0][-1]) else keys[0]):
                yield met(np.concatenate([*held[0], keys[:cut]]), np.concatenate([*held[1], ids[:cut]]))
                held = [[], []]
            held[0].append(keys[cut:])
            held[1].append(ids[cut:])
    yield met(np.concatenate(held[0]), np.concatenate(held[1]))


def _near(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that sketches don't rule out, with the distance ``bits``."""

    def work(batch):
        a, b, n, m, one, two = (c.to_pylist() for c in batch.columns)
        bits = []
        for x, y in zip(one, two, strict=True):
            size = min(len(x), len(y))
            bits.append((int.from_bytes(folded(x, size)) ^ int.from_bytes(folded(y, size))).bit_count())
        n, m, bits = np.array(n), np.array(m), np.array(bits)
        near = pa.array(np.maximum(bits, np.abs(n - m)) <= most_apart(n, m))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.int64())], ["a", "b", "bits"]).filter(near)

    one, two = (nodes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
    return map_batches(both, lambda: work, "a long, b long, bits long")


def _needs(met: DataFrame, nodes: DataFrame) -> DataFrame:
    """``doc_id`` and ``need``: how many keys that are not crowded any linked document shares with it."""
    crowds = met.where("crowded").groupBy(F.col("b").alias("doc_id")).agg(F.count("*").alias("crowds"))
    certain = nodes.groupBy("doc_id").agg(F.min("certain").alias("certain"))
    return certain.join(crowds, "doc_id", "left").select("doc_id", (F.col("certain") - F.coalesce("crowds", F.lit(0))).alias("need"))


def _sharing(met: DataFrame, needs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that share as many keys as both of them need."""
    pairs = met.where("not crowded").groupBy("a", "b").agg(F.count("*").alias("shared"))
    for end in "ab":
        pairs = pairs.join(needs.withColumnRenamed("doc_id", end), end).where("shared >= need").drop("need")
    return pairs.select("a", "b")


def _families(crowded: DataFrame, needs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``doc_id``, ``family``, ``n_shingles`` and ``sketch`` of documents that crowded keys alone may link."""
    rows = written(crowded.join(needs.where("need <= 0").select(F.col("doc_id").alias("id")), "id", "left_semi"), "crowded-keys")
    links = rows.join(rows.groupBy("key").agg(F.min("id").alias("low")), "key").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()
    found = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    return written(found.join(nodes.select("doc_id", "n_shingles", "sketch"), "doc_id"), "families")


def _compared(families: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Candidate pairs within families. Without ``groups`` each document is paired with the most central
    one near it; with them, all near documents of different groups are."""
    size = F.length("sketch")
    sizes = F.when((4 * F.col("n_shingles") <= 5 * size) & (size > 8), F.array(size, size / 2)).otherwise(F.array(size))
    rows = families.withColumn("size", F.explode(F.transform(sizes, lambda s: s.cast("int"))))
    rows = rows.join(rows.groupBy("family", "size").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), ["family", "size"])
    own, every = F.expr("pmod(xxhash64(doc_id), parts)"), groups is not None
    if groups is None:
        rows = rows.withColumn("group", F.col("doc_id"))
        meets = F.when(own == 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: F.struct(F.lit(0).cast("long").alias("i"), i.alias("j"))))
        meets = meets.otherwise(F.array(F.struct(F.lit(0).cast("long").alias("i"), own.alias("j"))))
    else:
        rows = rows.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
        meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    rows = rows.withColumn("meet", F.explode(meets)).select("family", "size", "meet.i", "meet.j", "doc_id", "n_shingles", "group", "sketch")

    def pairs(table: pa.Table) -> pa.Table:
        ids, n, group = (table[c].to_numpy() for c in ("doc_id", "n_shingles", "group"))
        width = table["size"][0].as_py()
        bits = np.frombuffer(b"".join(folded(s, width) for s in table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        common = 2 * np.unpackbits(bits.view(np.uint8), axis=1).sum(0, dtype=np.int64) > len(ids)
        order = np.argsort(np.bitwise_count(bits ^ np.packbits(common).view(np.uint64)).sum(1), kind="stable")
        ids, n, group, bits, left, right = ids[order], n[order], group[order], bits[order], [], []
        while len(ids) > 1:
            apart = np.maximum(np.bitwise_count(bits[1:] ^ bits[0]).sum(1, dtype=np.int64), np.abs(n[1:] - n[0]))
            near = apart <= most_apart(n[1:], n[0])
            hit = ids[1:][near & (group[1:] != group[0])]
            left.append(np.full(len(hit), ids[0]))
            right.append(hit)
            rest = np.r_[False, np.ones(len(near), bool) if every else ~near]
            ids, n, group, bits = ids[rest], n[rest], group[rest], bits[rest]
        a, b = (np.concatenate([np.empty(0, np.int64), *part]) for part in (left, right))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return rows.groupBy("family", "size", "i", "j").applyInArrow(pairs, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""

    def work(batch):
        a, b = (np.array([np.frombuffer(s, np.uint64) for s in batch.column(c).to_pylist()] + [None], object)[:-1] for c in ("set_a", "set_b"))
        same = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b, strict=True)]
        linked = [9 * s >= 4 * (len(x) + len(y)) for s, x, y in zip(same, a, b, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one, two = (sets.select(F.col("doc_id").alias(x), F.col("hashes").alias(f"set_{x}")) for x in "ab")
    return map_batches(pairs.join(two, "b").join(one, "a").select("a", "b", "set_a", "set_b"), lambda: work, "a long, b long")


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``doc_id`` is not in ``ids``: a row stays if the bit of its id's hash
    is set. The bits take a few MB however many ids there are, and no row of ``docs`` is shuffled."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    word, at = F.shiftright(bit, 6), (bit % 64).cast("int")
    marks = ids.select(word.alias("word"), F.expr("1L").alias("one"), at.alias("at")).groupBy("word").agg(F.expr("bit_or(shiftleft(one, at))").alias("bits"))
    rows = docs.withColumn("word", word).withColumn("at", at)
    return rows.join(F.broadcast(marks), "word").where("shiftright(bits, at) & 1 = 1").select(docs.columns)


def _whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``hashes`` of at least the documents in ``ids``."""

    def make():
        hasher = ShingleHasher()

        def work(batch):
            for part in text_blocks(batch):
                hashes = [h.tobytes() for h in shingle_sets(part.column(1), hasher)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(hashes, pa.binary())], ["doc_id", "hashes"])

        return work

    return map_batches(_marked(_texts(docs), ids), make, "doc_id long, hashes binary")


def _grouped(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with the groups of both, ``group_a`` and ``group_b``; a document without one is its own."""
    for end in "ab":
        names = groups.select(F.col("doc_id").alias(end), F.col("component").alias(f"group_{end}"))
        pairs = pairs.join(names, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    return pairs


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach. Words are what blanks, tabs and line ends
    separate, A to Z in lower case; a text of fewer than five words is one shingle. Null, empty and
    blank texts have no shingles and link to nothing. Rows without a ``doc_id`` keep null ids and link to nothing;
    rows that share one are one document of the graph, linked by any of their texts. Other columns are
    ignored; an empty table gives an empty result.
    """
    sketches = map_batches(_texts(docs), sketcher, "doc_id long, n_shingles long, same_as long, certain int, keys array<long>, sketch binary")
    sets = written(sketches, "shingle-sketches")
    nodes = sets.where("keys is not null")
    keyed = nodes.select(F.explode("keys").alias("key"), "doc_id")
    met = written(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_meetings, "a long, b long, crowded boolean"), "shared-keys")
    needs = written(_needs(met, nodes), "needed-keys")
    near = written(_near(_sharing(met, needs), nodes), "near-sketches")
    families = _families(met.where("crowded").select(F.col("a").alias("key"), F.col("b").alias("id")), needs, nodes)

    ids = reduce(DataFrame.union, [near.select("a"), near.select("b"), families.select("doc_id")]).toDF("doc_id")
    whole = written(_whole_sets(docs, ids), "shingle-sets")
    closest = near.groupBy("b").agg(F.min(F.struct("bits", "a")).alias("best")).select("best.a", "b")
    copies = sets.where("same_as is not null").select(F.col("doc_id").alias("a"), F.col("same_as").alias("b"))
    links = written(_linked(closest.unionByName(_compared(families, None)).distinct(), whole).unionByName(copies), "similar-pairs")
    groups = written(connected_components(links).select(F.col("node").alias("doc_id"), "component"), "similar-groups")

    open_ = _grouped(near, groups).where("group_a != group_b").select("a", "b")
    more = _grouped(_linked(open_.unionByName(_compared(families, groups)).distinct(), whole), groups)
    merged = connected_components(more.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    found = sets.select("doc_id", "n_shingles").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    found = found.join(merged.select(F.col("node").alias("component"), F.col("component").alias("low")), "component", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("low", "component").alias("component_id"))
