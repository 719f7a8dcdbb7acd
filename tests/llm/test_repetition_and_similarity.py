"""Periodic runs, shingle similarity and spelling variants against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lakeops.llm import periodic_runs, shingle_join, spelling
from tests.llm.test_text_operators import documents, made_up


def plain_runs(words):
    """All runs, by walking every diagonal."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            if len(run) >= max(24, 3 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng):
    words = []
    while rng.random() < 0.8:
        unit = [rng.choice("abcdef"[: rng.choice((2, 3, 6))]) for _ in range(rng.choice((1, 2, 5, 13, 17, 30)))]
        if rng.random() < 0.4:  # a period that repeats some of its own words
            unit = 2 * unit + [rng.choice("ab") for _ in range(rng.randint(1, 20))]
        words += (unit * rng.randint(1, 7))[: rng.randint(1, 200)]
    return words


def test_runs_match_all_diagonals(spark):
    rng = random.Random(3)
    texts = [looping(rng) for _ in range(150)] + [["on"] * 5000, ["a", "b"] * 12, ["a", "b"] * 11]
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(documents(spark, [" \t".join(t) for t in texts])).collect() if r.doc_id is not None}
    for i, words in enumerate(texts):
        want = plain_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
        assert [tuple(r) for r in got[i].runs] == want and got[i].n_words == len(words)
        repeated = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert all(got[i].runs == [] and got[i].collapsed == "" for i in (900, 901, 902))
    assert periodic_runs.periodic_runs(documents(spark, []).limit(0)).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def similar_components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    moved = True
    while moved:
        moved = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                moved = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("crowd", [16, 3])
def test_similar_documents_match_all_pairs(spark, monkeypatch, crowd):
    """Copies with more and more replaced words, around sizes where bands meet; low limits send them to families."""
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    monkeypatch.setattr(shingle_join, "BLOCK", 4096 if crowd == 16 else 7)
    rng, texts = random.Random(6), ["one", "ONE", "one two three", "one two three four", ""]
    for size in (9, 20, 67, 69, 262, 1100):
        words = made_up(size, size).split()
        for k in range(24):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + size // 60)):
                copy[rng.randrange(len(copy))] = f"new{k}"
            texts.append(" ".join(copy[: len(copy) - k % 3]))
    got = [r for r in shingle_join.similar_documents(documents(spark, texts)).collect()]
    want = similar_components(dict(enumerate(texts)) | {900: None, 901: "", 902: " "})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [None] and len(got) == len(texts) + 4


def test_similar_documents_of_an_empty_table(spark):
    assert shingle_join.similar_documents(documents(spark, []).limit(0)).count() == 0


def test_sketching_a_large_batch_takes_little_memory():
    text = made_up(3, 600).encode()  # made up for this test
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), pa.array([b"%d " % i + text for i in range(4000)])], ["doc_id", "text"])
    work = shingle_join.sketcher()
    tracemalloc.start()
    try:
        sizes = [n for part in work(batch) for n in part["n_shingles"].to_pylist()]
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
    assert len(sizes) == 4000 and min(sizes) > 500


def test_marks_keep_every_listed_document(spark, monkeypatch):
    docs, ids = spark.range(-500, 3000).toDF("doc_id"), spark.range(-500, 3000, 7).toDF("doc_id")
    kept = {r.doc_id for r in shingle_join._marked(docs, ids).collect()}
    assert kept >= set(range(-500, 3000, 7)) and len(kept) < 520
    monkeypatch.setattr(shingle_join, "MARKS", 64)
    assert shingle_join._marked(docs, ids).count() == 3500


def test_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(2)
    for n in (1, 15, 16, 63, 500):
        one, two = (np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for _ in range(2))
        two = np.union1d(one[n // 10 :], two[: n // 5 + 1])
        bits = [shingle_join.sketch(s) for s in (one, two)]
        bits = [int.from_bytes(shingle_join.folded(b, min(map(len, bits)))) for b in bits]
        assert (bits[0] ^ bits[1]).bit_count() <= len(np.setxor1d(one, two))


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups_match_all_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("aéBÿ×") for _ in range(rng.randint(3, 7))) for _ in range(400)] + ["a" * 300, "a" * 301, "aaaaa", "aaaaaa"]
    texts = [" ".join(rng.choices(words, k=300)) + "-".join(words[-4:] * 3) for _ in range(12)]
    docs = documents(spark, texts).unionByName(documents(spark, texts[:1]))  # repeated rows count again
    counts = {}
    for row in docs.collect():
        for w in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
            counts[w] = counts.get(w, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    got = {r.word: r for r in spelling.spelling_groups(docs).collect()}
    assert got.keys() == counts.keys() and form
    for w, row in got.items():
        root = w
        while root in form:
            root = form[root]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (counts[w], len(near[w]), form.get(w), counts.get(form.get(w)), root)
    assert spelling.spelling_groups(docs.limit(0)).count() == 0


def test_search_of_a_long_list_takes_little_memory():
    """Words with the same first half are held as one list, however many there are."""
    rng = random.Random(1)
    words = sorted({b"abc" + bytes(rng.choices(b"abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(12000)})
    tracemalloc.start()
    word, near = spelling.near_entries(words, np.zeros(len(words), np.int64), np.full(len(words), 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(word) == len(near) > len(words)
    assert peak < 400e6
