"""Groups of spelling variants: words that differ by one character, led by the most frequent one.

Words within one edit of each other share either the first half of the shorter one or its second half.
So every word joins the sorted list of each half that it may share (second halves with the words
reversed), and each list is searched by itself. Blocks of words are compared with their lists at once: a
list is scanned as ranges that share a prefix, each with the banded row of the edit matrix between
this prefix and a word. Words further down that share the prefix go on from that row, and a range
whose prefix is more than one edit away from a word is left out for it.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import blocks, map_batches, texts, written

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
LIST_ROWS = 1 << 16  # words whose lists are held at once; a longer list is held whole
SEARCHED = 1 << 12  # words that are searched at once, each with all ranges that it may still match
TEXT_BYTES = 1 << 22  # text whose words are counted at once


def vocabulary(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` (occurrences in all texts) of the words of at least ``min_length`` characters
    and ``min_count`` occurrences. Letters are Latin ones up to U+00FF; A to Z count as lower case."""

    def make():
        def work(batch):
            sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
            for start, end in blocks(sizes, TEXT_BYTES):
                counts: Counter = Counter()
                for text in texts(batch.column(0).slice(start, end - start)):
                    counts.update(WORD.findall(text.translate(LOWER)))
                long = [(w, n) for w, n in counts.items() if len(w) >= min_length]
                yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        return work

    counted = map_batches(docs.select(F.col("text").cast("string")), make, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _lists(words: DataFrame) -> DataFrame:
    """Each word under the halves that it may share with a word at most as long (``shorter`` letters)."""
    halves = F.expr(
        """flatten(transform(array(length(word), length(word) - 1), shorter -> array(
             named_struct('half', concat(shorter, '<', left(word, shorter div 2)), 'shared', shorter div 2, 'shorter', shorter, 'entry', word),
             named_struct('half', concat(shorter, '>', right(word, shorter - shorter div 2)), 'shared', shorter - shorter div 2, 'shorter', -shorter, 'entry', reverse(word)))))"""
    )
    return words.where("word != ''").select("n", F.inline(halves))


def near_entries(entries: list[bytes], lists: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all ordered pairs of different entries within one edit, both in the same list.

    ``entries`` are Latin-1 words sorted within each of the ``lists`` (numbers in ascending order);
    all words of a list share their first ``shared`` letters."""
    size = np.array([len(e) for e in entries])
    first = np.cumsum(size + 3) - size - 3
    letters = np.frombuffer(b"".join(e + b"\0\0\0" for e in entries), np.uint8)
    bounds = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1], True])
    # Letters that neighbours have in common; -1 where a list starts.
    common = shared.copy()
    common[bounds[:-1]] = -1
    open_ = np.flatnonzero(common >= 0)
    while len(open_):
        at = common[open_]
        same = (letters[first[open_] + at] == letters[first[open_ - 1] + at]) & (at < size[open_])
        open_ = open_[same]
        common[open_] += 1
    found = [_near_block(np.arange(at, min(at + SEARCHED, len(entries))), bounds, common, shared, letters, first, size) for at in range(0, len(entries), SEARCHED)]
    left, right = zip(*found, strict=True)
    return np.concatenate(left), np.concatenate(right)


def _near_block(word, bounds, common, shared, letters, first, size) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``near_entries`` whose first word is one of ``word``."""
    left, right = [], []
    which = np.searchsorted(bounds, word, "right") - 1
    low, high = bounds[which], bounds[which + 1]
    depth = shared[word].astype(np.int64)
    one = np.ones(len(word), np.int8)
    before, level, after = one, 0 * one, one  # edits between the prefix and depth - 1, depth and depth + 1 letters of the word
    while len(word):
        # Entries that end here stand first in their range.
        ended = size[low] == depth
        rest = size[word] - depth
        edits = np.select([rest == -1, rest == 0, rest == 1], [before, level, after], 2)
        hit = ended & (edits <= 1) & (word != low)
        left.append(word[hit])
        right.append(low[hit])
        low = low + ended
        live = low < high
        word, low, high, depth, before, level, after = (a[live] for a in (word, low, high, depth, before, level, after))
        # Split every range by its next letter.
        starts, parts = _parts(common, low, high, depth)
        word, high, depth, before, level, after = (np.repeat(a, parts) for a in (word, high, depth, before, level, after))
        last = np.cumsum(parts) - 1
        ends = np.r_[starts[1:], 0][: len(starts)]
        ends[last] = high[last]
        low, high = starts, ends
        letter, at = letters[first[low] + depth], first[word] + np.minimum(depth, size[word])
        new_before = np.minimum(before + (letters[at - 1] != letter), level + 1)
        new_level = np.minimum(np.minimum(level + (letters[at] != letter), after + 1), new_before + 1)
        new_after = np.minimum(after + (letters[at + 1] != letter), new_level + 1)
        near = np.minimum(np.minimum(new_before, new_level), new_after) <= 1
        word, low, high, depth = word[near], low[near], high[near], depth[near] + 1
        before, level, after = (a[near].astype(np.int8) for a in (new_before, new_level, new_after))
    return np.concatenate([*left, word]), np.concatenate([*right, word])


def _parts(common, low, high, depth) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of each range start that differ in the letter at ``depth``, and their number."""
    starts, parts = [np.empty(0, np.int64)], np.zeros(len(low), np.int64)
    order = [np.empty(0, np.int64)]
    for d in np.unique(depth).tolist():
        mine = np.flatnonzero(depth == d)
        cuts = np.flatnonzero(common <= d)
        a, b = np.searchsorted(cuts, low[mine], "right"), np.searchsorted(cuts, high[mine], "left")
        n = b - a
        own = np.repeat(mine, n + 1)
        offset = np.arange(len(own)) - np.repeat(np.cumsum(n + 1) - n - 1, n + 1)
        inner = np.repeat(a, n + 1) + offset - 1
        starts.append(np.where(offset == 0, low[own], cuts[np.minimum(inner, len(cuts) - 1)] if len(cuts) else 0))
        parts[mine] = n + 1
        order.append(own)
    starts, order = np.concatenate(starts), np.concatenate(order)
    return starts[np.argsort(order, kind="stable")], parts


def _near_rows(rows: pa.Table) -> pa.RecordBatch:
    """The near words of whole lists; a pair that shares both halves counts in the list of the first."""
    entries = [e.encode("latin-1") for e in rows["entry"].to_pylist()]
    lists = rows["half"].combine_chunks().dictionary_encode().indices.to_numpy()
    shorter = rows["shorter"].to_numpy().astype(np.int64)
    word, near = near_entries(entries, lists, rows["shared"].to_numpy().astype(np.int64))
    size = np.array([len(e) for e in entries])
    own = np.minimum(size[word], size[near]) == np.abs(shorter[word])
    for k in np.flatnonzero(own & (shorter[word] < 0) & (size[word] != size[near])).tolist():
        half = -int(shorter[word[k]]) // 2
        own[k] = entries[word[k]][-half:] != entries[near[k]][-half:]
    word, near = word[own], near[own]
    spelled = pc.if_else(pc.less(rows["shorter"], 0), pc.utf8_reverse(rows["entry"]), rows["entry"]).combine_chunks()
    n = rows["n"].combine_chunks()
    columns = [spelled.take(pa.array(word)), n.take(pa.array(word)), spelled.take(pa.array(near)), n.take(pa.array(near))]
    return pa.RecordBatch.from_arrays(columns, ["word", "n", "near", "near_n"])


def _search(batches):
    """Rows sorted by list: searches whole lists, about LIST_ROWS words at a time."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        halves = batch.column("half")
        cut = pc.index(halves, halves[-1]).as_py()  # the last list may go on in the next batch
        going_on = cut == 0 and held and held[-1].column("half")[-1] == halves[0]
        if rows + cut >= LIST_ROWS and not going_on:
            yield _near_rows(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held, rows = [], 0
            batch = batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield _near_rows(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every two words of a vocabulary (distinct ``word``
    with count ``n``) that one inserted, deleted or replaced character turns into each other."""
    lists = _lists(words).select("half", "shared", "shorter", "entry", "n")
    return lists.repartition("half").sortWithinPartitions("half", "entry").mapInArrow(_search, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where ``form`` leads in the end; the way left halves in each step."""
    links = written(forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while links.where("moved").limit(1).count():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        links = written(step, "spelling-roots")
    return links.drop("moved")


def spelling_groups(docs: DataFrame, min_length: int = 5, min_count: int = 3, lead: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every word of the vocabulary.

    ``form`` is the most frequent near word (of equally frequent ones the first in code-point order) if
    it occurs at least ``lead`` times as often as the word, else null. ``root`` is where the forms lead:
    the word itself if it has none. All rows count, also repeated ones; null, empty and blank texts
    have no words; other columns are ignored; an empty table gives an empty result.
    """
    words = written(vocabulary(docs, min_length, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    leads = -F.col("best.order") >= lead * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.form")).alias("form"),
        F.when(leads, -F.col("best.order")).alias("form_n"),
    )
    forms = written(forms, "spelling-forms")
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))
