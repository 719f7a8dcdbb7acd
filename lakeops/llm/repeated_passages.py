"""Removes passages that earlier documents have too, byte by byte, wherever they begin.

A byte goes if it lies in a string of LENGTH bytes that also occurs in a document with a smaller id.

* Anchors: in every string of LENGTH bytes the place with the smallest hash of ANCHOR bytes is marked, so
  equal strings are marked at the same place. Anchors are dealt out by hash to find those that several
  documents share; most of the text has none of these.
* Fragments: around each shared anchor, the text that strings with this anchor can cover is dealt out by
  the anchor. Equal fragments count once, for their smallest document. Those that share most of a
  string with another document's are joined, and a suffix array brings their equal strings together.
* Every document gets its spans back and is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import map_batches, written
from lakeops.llm.suffixes import suffix_array

LENGTH = 50
ANCHOR = 20
REACH = LENGTH - ANCHOR  # bytes on either side of an anchor that a string with it can cover
WIDTH = ANCHOR + 2 * REACH
STEP = 3  # divides REACH
STRETCH = 1 << 18  # bytes of text hashed at once
BLOCK = 1 << 22  # bytes of text whose anchors travel together
JOINED = 1 << 16  # bytes of fragments in one suffix array: small enough for a processor's cache
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
POWERS = np.array([pow(int(BASE), ANCHOR - 1 - i, 1 << 64) for i in range(ANCHOR)], np.uint64)


def _hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR bytes from every position."""
    out = data.astype(np.uint64)  # doubles the hashed length, then adds the rest
    for step in (1, 2, 4, 8):
        out = out[: len(out) - step] * np.uint64(pow(int(BASE), step, 1 << 64)) + out[step:]
    rest = data.astype(np.uint64)
    for i in range(16, ANCHOR):
        out = out[: len(data) - i] * BASE + rest[i:]
    out = (out ^ out >> np.uint64(32)) * MIX
    return out ^ out >> np.uint64(29)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[: len(values) - step], values[step:])
        have += step
    return values


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of a text's anchors, a stretch of the text at a time. Whether a place is an
    anchor depends on the hashes up to REACH places away, so stretches overlap by that much."""
    for begin in range(0, len(data), STRETCH):
        since = max(begin - REACH, 0)
        at, hashes = _anchors_of(data[since : begin + STRETCH + REACH + ANCHOR - 1])
        own = (at >= begin - since) & (at < begin - since + STRETCH)
        yield at[own] + since, hashes[own]


def _anchors_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = _hashes(data)
    least = _sliding(hashes, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == hashes)
    return at, hashes[at]


def _dealt(part: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each part with the compressed bytes of its rows of all columns."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    ends = np.r_[starts[1:], len(order)]
    press = zstandard.ZstdCompressor(level=3).compress
    cells = [pa.array([press(c[order[a:b]].tobytes()) for a, b in zip(starts, ends, strict=True)], pa.binary()) for c in columns]
    yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *cells], ["part", *(f"c{i}" for i in range(len(cells)))])


def _whole_parts(batches: Iterator[pa.RecordBatch], kinds: tuple) -> Iterator[list[np.ndarray]]:
    """The columns of each part; rows come sorted by part."""
    now, held = None, []
    for batch in batches:
        for part, *cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != now and held:
                yield [np.frombuffer(b"".join(c), k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)]
                held = []
            now = part
            held.append([zstandard.decompress(c) for c in cells])
    if held:
        yield [np.frombuffer(b"".join(c), k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)]


def _by_document(docs: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row for each document with its values, 32-bit numbers as bytes."""
    order = np.argsort(docs, kind="stable")
    ids, starts = np.unique(docs[order], return_index=True)
    ends = np.r_[starts[1:], len(order)]
    cells = [pa.array([c[order[a:b]].astype(np.int32).tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(ids), *cells], ["doc_id", *names])


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def shared_anchors(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` and ``at`` (packed positions) of anchors that occur in several documents."""

    def mark(batches):
        held, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for at, hashes in anchors(np.frombuffer(_utf8(text.as_py()), np.uint8)):
                    held.append((hashes, np.full(len(at), doc), at.astype(np.int32)))
                    size += len(at)
                    if size > BLOCK // 16:
                        yield from deal(held)
                        held, size = [], 0
        if size:
            yield from deal(held)

    def deal(held):
        hashes, docs, at = map(np.concatenate, zip(*held, strict=True))
        yield from _dealt(hashes % np.uint64(parts), [hashes, docs, at])

    def share(batches):
        for hashes, docs, at in _whole_parts(batches, (np.uint64, np.int64, np.int32)):
            order = np.lexsort((docs, hashes))
            hashes, docs, at = hashes[order], docs[order], at[order]
            first = np.r_[True, hashes[1:] != hashes[:-1]]
            starts = np.flatnonzero(first)
            ends = np.r_[starts[1:], len(hashes)]
            several = (docs[starts] != docs[ends - 1])[np.cumsum(first) - 1]
            if several.any():
                yield _by_document(docs[several], [at[several]], ["at"])

    dealt = docs.mapInArrow(mark, "part int, c0 binary, c1 binary, c2 binary")
    return dealt.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(share, "doc_id long, at binary")


def _fragments(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(REACH, np.uint8)])
    return sliding_window_view(padded, WIDTH)[at]


def _surroundings(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the bytes that all strings beginning at ``start`` to ``start + STEP`` cover: fragments
    with an equal string there agree in them."""
    heads = [np.zeros(len(rows), np.uint64)]
    for column in rows.T:
        heads.append(heads[-1] * BASE + column)
    for start in range(0, REACH, STEP):
        yield start, heads[start + LENGTH] - heads[start + STEP] * np.uint64(pow(int(BASE), LENGTH - STEP, 1 << 64))


def _earliest(rows: np.ndarray, docs: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For distinct fragments the smallest document of every string: [fragment, start in fragment]."""
    starts = np.arange(REACH + 1)
    valid = (starts >= REACH - left[:, None]) & (starts <= right[:, None])
    own = np.where(valid, docs[:, None], np.iinfo(np.int64).max)
    first, last = np.full(len(rows), WIDTH), np.full(len(rows), -1)  # where strings with a partner may begin
    for start, keys in _surroundings(rows):
        _, which = np.unique(keys, return_inverse=True)
        low, high = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), np.iinfo(np.int64).min)
        np.minimum.at(low, which, docs)
        np.maximum.at(high, which, docs)
        near = (low < high)[which]  # one document's own repeats take nothing from it
        first[near] = np.minimum(first[near], start)
        last[near] = start + STEP
    chosen = np.flatnonzero(last >= 0)
    if not len(chosen):
        return own
    middle = np.ascontiguousarray(rows[chosen][:, REACH : REACH + ANCHOR]).view(f"V{ANCHOR}").ravel()
    chosen = chosen[np.argsort(middle, kind="stable")]
    middle = np.sort(middle)
    borders = np.r_[np.flatnonzero(np.r_[True, middle[1:] != middle[:-1]]), len(chosen)]
    start = 0
    while start < len(chosen):  # whole anchors, about JOINED bytes at once
        end = int(borders[max(np.searchsorted(borders, start + JOINED // WIDTH, "right") - 1, np.searchsorted(borders, start, "right"))])
        block = chosen[start:end]
        # All strings in question run over their anchor, so a short number can stand for it.
        code = (np.searchsorted(borders, np.arange(start, end), "right") - np.searchsorted(borders, start, "right")).astype(">u2")
        short = np.concatenate([rows[block, :REACH], code.view(np.uint8).reshape(-1, 2), rows[block, REACH + ANCHOR :]], axis=1)
        column = np.arange(short.shape[1])
        kept = (column >= first[block, None]) & (column < last[block, None] + LENGTH - ANCHOR + 2)
        order = np.flatnonzero(kept)[np.array(suffix_array(short[kept].tobytes()))]
        row, offset = np.divmod(order, short.shape[1])
        fits = offset <= last[block[row]]
        fits[fits] = valid[block[row[fits]], offset[fits]]
        row, offset = row[fits], offset[fits]
        order = row * WIDTH + offset
        if len(order):
            strings = sliding_window_view(rows[block].ravel(), LENGTH)
            equal = np.zeros(len(order), bool)
            for a in range(1, len(order), 65536):
                b = min(a + 65536, len(order))
                equal[a:b] = (strings[order[a:b]] == strings[order[a - 1 : b - 1]]).all(axis=1)
            groups = np.flatnonzero(~equal)
            least = np.minimum.reduceat(docs[block[row]], groups)
            own[block[row], offset] = np.repeat(least, np.diff(np.r_[groups, len(order)]))
        start = end
    return own


def repeated_spans(texts: DataFrame, shared: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` with packed ``start`` and ``end`` of strings that smaller documents have."""

    def cut(batches):
        held, size = [], 0
        for batch in batches:
            for doc, data, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(zstandard.decompress(data), np.uint8)
                at = np.frombuffer(b"".join(places), np.int32)
                for k in range(0, len(at), 65536):
                    some = at[k : k + 65536]
                    left, right = np.minimum(some, REACH), np.minimum(len(data) - ANCHOR - some, REACH)
                    held.append((_fragments(data, some), np.full(len(some), doc), some, left.astype(np.int8), right.astype(np.int8)))
                    size += len(some)
                    if size > BLOCK // 64:
                        yield from deal(held)
                        held, size = [], 0
        if size:
            yield from deal(held)

    def deal(held):
        rows, *rest = map(np.concatenate, zip(*held, strict=True))
        hashes = (rows[:, REACH : REACH + ANCHOR] * POWERS).sum(axis=1, dtype=np.uint64)
        yield from _dealt((hashes ^ hashes >> np.uint64(31)) % np.uint64(parts), [rows, *rest])

    def join(batches):
        for flat, docs, at, left, right in _whole_parts(batches, (np.uint8, np.int64, np.int32, np.int8, np.int8)):
            rows = np.concatenate([flat.reshape(-1, WIDTH), left.view(np.uint8)[:, None], right.view(np.uint8)[:, None]], axis=1)
            _, first, which = np.unique(np.ascontiguousarray(rows).view(f"V{WIDTH + 2}").ravel(), return_index=True, return_inverse=True)
            smallest = np.full(len(first), np.iinfo(np.int64).max)
            np.minimum.at(smallest, which, docs)
            earliest = _earliest(rows[first, :WIDTH], smallest, left[first], right[first])
            for k in range(0, len(docs), 65536):
                own = slice(k, k + 65536)
                hit = earliest[which[own]] < docs[own, None]
                if hit.any():
                    row, offset = np.nonzero(hit)  # all strings of an anchor overlap, so they are one span
                    breaks = np.r_[True, row[1:] != row[:-1]]
                    ends = np.r_[np.flatnonzero(breaks)[1:], len(row)] - 1
                    begin = at[own][row[breaks]] - REACH + offset[breaks]
                    yield _by_document(docs[own][row[breaks]], [begin, at[own][row[ends]] - REACH + offset[ends] + LENGTH], ["start", "end"])

    placed = shared.groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    dealt = texts.join(placed, "doc_id").select("doc_id", "data", "at").mapInArrow(cut, "part int, c0 binary, c1 binary, c2 binary, c3 binary, c4 binary")
    return dealt.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(join, "doc_id long, start binary, end binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (bytes) of every row.

    Strings are judged on the texts as given. Null and empty texts have no bytes; texts under LENGTH
    bytes lose none. Rows without ``doc_id`` neither lose bytes nor take any from others. Rows that share
    an id are one document's versions: they take nothing from each other and lose the bytes at the places
    found in any of them. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack():
        press = zstandard.ZstdCompressor()

        def work(batch):
            packed = [press.compress(_utf8(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "data"])

        return work

    def trim():
        def work(batch):
            out = []
            for doc, data, starts, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = np.frombuffer(zstandard.decompress(data), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for packed, step in ((starts, 1), (ends, -1)):
                    np.add.at(edges, np.minimum(np.frombuffer(b"".join(packed or ()), np.int32), len(data)), step)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                out.append((doc, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

        return work

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = map_batches(docs, pack, "doc_id long, data binary")
    shared = written(shared_anchors(docs.where("doc_id is not null"), parts), "shared-anchors")
    spans = written(repeated_spans(texts.where("doc_id is not null"), shared, parts), "repeated-spans")
    gathered = spans.groupBy("doc_id").agg(F.collect_list("start").alias("start"), F.collect_list("end").alias("end"))
    joined = texts.join(gathered, "doc_id", "left").select("doc_id", "data", "start", "end")
    return map_batches(joined, trim, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
