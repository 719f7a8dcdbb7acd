"""Stretches of a text that repeat with a fixed period, found by seeds on diagonals.

A run is a stretch of consecutive words in which words ``period`` apart are equal, at least three
periods and MIN_WORDS words long, that no neighbouring word extends. In a run of period q at least
max(2q, SEED) consecutive words equal the words q later. So runs are sought in bands of periods:
for periods up to SEED the seeds are the SEED-grams, for periods in (k/2, k] the k-grams. A gram that
is as long as the period occurs next exactly one period later, so each occurrence is paired with the
next one of the same text only, however often it occurs. The paired words are extended along their
diagonal (their lag); what a lag has covered is not extended again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import blocks, map_batches

MIN_WORDS = 24
PERIODS = 3
SEED = 16  # MIN_WORDS less the longest period that fits PERIODS times
BLOCK_BYTES = 1 << 22


def _equal_ahead(words: np.ndarray, i: int, j: int, end: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, up to ``end``."""
    n, step = 0, 32
    while j + n < end:
        size = min(step, end - j - n)
        differ = words[i + n : i + n + size] != words[j + n : j + n + size]
        if differ.any():
            return n + int(differ.argmax())
        n, step = n + size, 2 * step
    return n


def _equal_behind(words: np.ndarray, i: int, j: int, start: int) -> int:
    """How many words before ``i`` equal those before ``j``, down to ``start``."""
    n, step = 0, 32
    while i - n > start:
        size = min(step, i - n - start)
        differ = words[i - n - size : i - n] != words[j - n - size : j - n]
        if differ.any():
            return n + int(differ[::-1].argmax())
        n, step = n + size, 2 * step
    return n


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each different key, and which keys occur more than once."""
    _, rank, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return rank, counts[rank] > 1


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in texts of ``sizes`` words that lie one after the other in
    ``words`` (numbers that are equal for equal words); the starts count through all texts."""
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    grams = np.full(len(words) + 1, -1)  # the number of the k-gram at a position; -1: occurs once in its text
    rank, often = _repeated(text * (int(words.max(initial=0)) + 1) + words)
    at, k = np.flatnonzero(often), 1
    grams[at] = rank[often]
    while len(at):
        if k >= SEED:
            order = at[np.argsort(grams[at], kind="stable")]
            lag = np.diff(order)
            seeds = (grams[order[1:]] == grams[order[:-1]]) & (lag <= k) & (lag > (k // 2 if k > SEED else 0))
            found += _extended(words, order[:-1][seeds], lag[seeds], k, text, ends, sizes)
        inside = at[at + k < len(words)]
        inside = inside[grams[inside + k] >= 0]
        rank, often = _repeated(grams[inside] * len(grams) + grams[inside + k])
        longer = np.full(len(grams), -1)
        longer[inside[often]] = rank[often]
        at, grams, k = inside[often], longer, 2 * k
    return sorted(found, key=lambda run: (run[0], run[2]))


def _extended(words, seeds, lags, k, text, ends, sizes) -> list[tuple[int, int, int]]:
    order = np.lexsort((seeds, lags))
    seeds, lags = seeds[order], lags[order]
    first = np.r_[True, (lags[1:] != lags[:-1]) | (seeds[1:] != seeds[:-1] + 1)][: len(seeds)]
    runs, covered = [], {}
    for i, lag in zip(seeds[first].tolist(), lags[first].tolist(), strict=True):
        if i < covered.get(lag, 0):
            continue
        end = int(ends[text[i]])
        stop = i + lag + k + _equal_ahead(words, i + k, i + lag + k, end)
        start = i - _equal_behind(words, i, i + lag, end - int(sizes[text[i]]))
        covered[lag] = stop - lag
        if stop - start >= max(MIN_WORDS, PERIODS * lag):
            runs.append((start, stop - start, lag))
    return runs


def _work(batch: pa.RecordBatch):
    data = [t or b"" for t in batch.column(1).to_pylist()]
    runs, collapsed, n_words = [], [], []
    for first, last in blocks(np.array([len(t) for t in data]), BLOCK_BYTES):
        texts = [t.split() for t in data[first:last]]
        sizes = np.array([len(t) for t in texts])
        words = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode().indices.to_numpy()
        starts = np.cumsum(sizes) - sizes
        own = [[] for _ in texts]
        found = find_runs(words.astype(np.int64), sizes)
        for (start, length, period), t in zip(found, np.searchsorted(starts, [r[0] for r in found], "right") - 1, strict=True):
            own[t].append((start - int(starts[t]), length, period))
        for t, of_text in zip(texts, own, strict=True):
            n_words.append(len(t))
            if of_text:
                edges = np.zeros(len(t) + 1, np.int64)
                for start, length, period in of_text:
                    edges[start + period] += 1
                    edges[start + length] -= 1
                t = [t[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            collapsed.append(b" ".join(t))
        runs += own
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in of_text] for of_text in runs]
    columns = [batch.column(0), pa.array(n_words, pa.int64()), pa.array(rows, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start, length and period in words, by start and period) and
    ``collapsed`` (the text's words without those that repeat a run's first period) of every row.

    Words are what blanks, tabs and line ends separate. Null, empty and blank texts have no words, no
    runs and an empty collapsed text. Repeated rows, rows that share a ``doc_id`` and rows without one
    are each judged by themselves; other columns are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_batches(source, lambda: _work, schema)
