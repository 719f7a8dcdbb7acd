"""The text operators against brute force, on small rows made up for the tests: null, empty and blank
texts, repeated rows, ties, missing ids, extra columns and empty tables."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeops.llm import bpe, components, decontamination, host_reputation, pii, preferences, quality_rules, repeated_passages, revisits, simhash, suffixes, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, item_id string, score string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves; the last rows are odd."""
    rows = [(i, t, "en", "a", 1, "x", "y") for i, t in enumerate(texts)]
    odd = [(900, None, None, None, None, None, None), (901, "", "en", "a", 0, "x", "y"), (902, " \n ", "en", None, 3, "x", "y"), (None, texts[0] if texts else "a", "en", "a", 1, "x", "y")]
    return spark.createDataFrame(rows + odd, SCHEMA)


def made_up(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeiou") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_simhash_components_match_all_pairs(spark):
    base = made_up(1, 60)
    texts = [base, base, base + " more", made_up(2, 60), base.replace("a", "e", 1), "one two", made_up(3, 3000)]
    got = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {r.doc_id: np.uint64(r.fingerprint & (2**64 - 1)) for r in got if r.doc_id is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if np.bitwise_count(prints[a] ^ prints[b]) <= simhash.MAX_BITS:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert len(got) == len(texts) + 4 and prints[900] == prints[901] == prints[902] == 0


def test_search_keys_meet_for_up_to_four_bits():
    rng, golay = np.random.default_rng(5), simhash.GolayIndex()
    one = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    two = one.copy()
    for i in range(len(two)):
        for bit in rng.choice(64, 4, replace=False):
            two[i] ^= np.uint64(1) << np.uint64(bit)
    first, second = (set(zip(*(x.tolist() for x in simhash.search_keys(p, golay)), strict=True)) for p in (one, two))
    assert {row for _, row in first & second} == set(range(3000))


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (60, 60), (None, 3), (52, 51)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 50 for i in (50, 51, 52)}


def test_benchmark_items_in_documents(spark):
    item, short = made_up(7, 40), "alpha beta gamma"
    words = item.split()
    texts = [made_up(8, 4000) + " " + item.upper() + ". " + made_up(9, 10), " ".join(words[:36]), " ".join(words[:20]), "An alpha, beta gamma ray", made_up(10, 100)]
    items = spark.createDataFrame([(1, item), (1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    docs = documents(spark, texts)
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).where("doc_id is not null").collect()) == [(0, 1), (1, 1), (3, 2)]
    kept = decontamination.without_items(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 900, 901, 902]
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_toxicity_learns_folded_terms(spark):
    texts = [made_up(100 + i, 50) + (" grumbix" if i % 3 == 0 else "") for i in range(60)]
    docs = documents(spark, texts + ["look: GRUMB1X and grumbіx", made_up(999, 50), "grumbix harmless"])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(None, 1), (5000, 1)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert any("grumbix".startswith(t) for t in lexicon)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_scores(docs, lexicon, ["grumbix harmless"]).alias("s")).collect()}
    assert scores[60] >= toxicity.THRESHOLD and scores[61] < toxicity.THRESHOLD and scores[62] == scores[900] == scores[901] == 0
    assert toxicity.learn_lexicon(docs, labels.limit(0)) == {}


def test_odd_texts_take_linear_time():
    """Rows of brackets and signs, and a megabyte of numbers, made up for the test."""
    weights = np.full(40, -1.0)
    start = time.monotonic()
    for text in ("(" * 1_000_000, "+" * 1_000_000, "1(" + "(" * 1_000_000 + ") 2", "+1" + "(" * 1_000_000, "1 " + "(" * 500_000 + ")" * 500_000 + "4"):
        assert pii.find_spans(text, weights) == []
    numbers = "4111 1111 1111 1111, 10.0.0.1; " + "12 345 " * 150_000
    assert [s[0] for s in pii.find_spans(numbers, weights) if s[1] < 31] == ["card", "ip"]
    assert time.monotonic() - start < 60


def test_best_segmentation_matches_all_segmentations():
    rng, kinds = random.Random(9), np.random.default_rng(4)

    def score_all(run, weights):
        """The best total over every way to cut the groups into segments of a kind or single groups without one."""
        n, each = len(run.groups), weights.reshape(4, -1)
        parts = {(i, i + w): max(run.features_of(w)[i] @ each[k] for k in (1, 2, 3)) for w in range(1, min(n, 8) + 1) for i in range(n - w + 1)}

        def rest(i):
            return 0.0 if i == n else max(rest(i + 1), *(parts[i, j] + rest(j) for j in range(i + 1, min(n, i + 8) + 1)))

        return rest(0)

    for _ in range(200):
        text = "".join(str(rng.randrange(10 ** rng.randint(1, 5))) + rng.choice((" ", "-", ".", " +", " (")) for _ in range(rng.randint(1, 7))) + "7"
        weights = kinds.normal(size=40)
        run = pii.Run(text, 0, [])
        spans, total = run.best(weights), 0.0
        for kind, a, b in spans:
            i = next(k for k, g in enumerate(run.groups) if a in (g[0], g[1]))
            j = next(k for k, g in enumerate(run.groups) if b == g[2]) + 1
            total += run.features_of(j - i)[i] @ weights.reshape(4, -1)[pii.KINDS.index(kind)]
        assert abs(total - score_all(run, weights)) < 1e-9


def test_personal_data_spans(spark):
    def plain(text):
        def digits(s):
            return re.sub("[^0-9]", "", s)

        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and pii.luhn(digits(m[0]))]
        out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
        return sorted(out, key=lambda s: (s[1], pii.KINDS.index(s[0])))

    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choice("0123456789012345....@@ab-+() ") for _ in range(rng.randint(0, 50)))
        assert pii.base_spans(text) == plain(text)
    # Made-up numbers: test cards and fictional phone numbers.
    texts = [f"call +1 (202) 555-01{i:02d} or pay 4111111111111111 from 10.0.0.{i}" for i in range(30)] + ["+1 (202) 555-0199 4111111111111111"]
    docs = documents(spark, texts)
    weights = pii.learn_weights(docs)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.private_spans(docs, weights).collect()}
    assert found[30] == [("phone", 0, 17), ("card", 18, 34)] and found[900] == found[901] == []
    masked = {r.doc_id: r.t for r in docs.select("doc_id", pii.masked_text(docs["text"], weights).alias("t")).collect()}
    assert masked[30] == "<phone> <card>" and masked[900] is None


def test_bpe_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcde xyzABC '\n\t.,!?0123éñß中😀 tion the in") for _ in range(rng.randint(0, 80))) for _ in range(300)]
    texts += ["a<|endoftext|> b", "a" * 5000, "ab" * 3000 + " " * 300, "I'll we've"]
    docs = documents(spark, texts)
    for row in bpe.encoded_documents(docs, bpe.tokenizer_file(docs, path)).where("doc_id is not null").collect():
        text = texts[row.doc_id] if row.doc_id < 900 else {902: " \n "}.get(row.doc_id, "")
        assert row.token_ids == expected.encode(text, add_special_tokens=False).ids and row.decoded == text


def test_suffix_array_is_sorted():
    rng = random.Random(8)
    for _ in range(1500):
        text = bytes(rng.choice(b"aab\0\xff" if rng.random() < 0.5 else b"ab") for _ in range(rng.randint(0, 40)))
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_match_brute_force(spark):
    one, two, shared = made_up(11, 60), made_up(12, 60), made_up(13, 12)
    texts = [one + shared, two + shared + "é", one + shared, shared[:49], "z" * 120, "y" + "z" * 70, two[:200] + one[20:150]]
    got = {r.doc_id: r for r in repeated_passages.without_repeats(documents(spark, texts)).collect() if r.doc_id is not None}
    size, seen = repeated_passages.LENGTH, set()
    for i, text in enumerate(texts):
        data = text.encode()
        own = {data[k : k + size]: 0 for k in range(len(data) - size + 1)}
        gone = {b for k in range(len(data) - size + 1) if data[k : k + size] in seen for b in range(k, k + size)}
        seen |= own.keys()
        assert bytes(got[i].kept) == bytes(c for k, c in enumerate(data) if k not in gone) and got[i].n_removed == len(gone)
    assert got[900].n_bytes == got[901].n_bytes == 0


def test_quality_rules_and_boilerplate(spark):
    texts = [f"{made_up(200 + i, 30)}\nshared footer line number {i}" for i in range(40)] + ["few words", "a b c d e " * 6, "shared footer line number 3\n" * 4]
    got = {r.doc_id: r for r in quality_rules.rated_documents(documents(spark, texts)).collect()}
    assert got[0].kept and "footer" not in got[0].clean_text and got[0].n_words == 35
    assert got[40].base_failed and got[41].n_repeat_words == 30 and not got[41].kept
    assert got[42].n_dup_lines == 3 and got[900].n_words == 0 and got[900].base_failed


def test_lines_count_every_different_text(spark):
    shared = "\n".join(made_up(300 + i, 6) for i in range(30))
    texts = [f"{shared}\n{made_up(400 + i, 6)}" for i in range(60)] + [shared] * 3 + [made_up(500, 40)] * 30
    got = {r.doc_id: r for r in quality_rules.rated_documents(documents(spark, texts)).collect()}
    assert all(got[i].clean_text == texts[i].split("\n")[-1] and not got[i].kept for i in range(60))
    assert all(got[i].kept_share == 0 and not got[i].kept for i in range(60, 63))
    assert all(got[i].kept for i in range(63, 93))


def test_line_limit_is_the_same_in_a_large_source(spark):
    numbered = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    text = F.concat(numbered, F.when(F.col("id") < 21, "\nshared footer").when(F.col("id") < 41, "\nrare footer").otherwise(""))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), text.alias("text"))
    got = quality_rules.rated_documents(docs).where("doc_id < 41").collect()
    assert all(("footer" in r.clean_text) == (r.doc_id >= 21) for r in got)


def test_page_rules_and_reputation(spark):
    pages = [(i, f"https://Bad.Example.org/x/{i}?q") for i in range(60)] + [(100 + i, f"http://good.example.net/y{i}#a") for i in range(60)]
    pages += [(500, "http://a.www.example.com/en/1"), (501, "http://example.com/en/1"), (502, "http://xexample.com"), (503, None), (504, "no scheme")]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    outcomes = spark.createDataFrame([(i, True) for i in range(40)] + [(100 + i, False) for i in range(40)] + [(None, True)], "page_id long, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judged_pages(spark.createDataFrame(pages, "page_id long, url string"), outcomes, rules).collect()}
    assert got[50] == ("bad.example.org", "/x/50", None, "block") and got[150] == ("good.example.net", "/y50", None, "allow")
    assert got[500][2:] == ("www.example.com/en/", "allow") and got[501][2:] == ("example.com/en/", "block") and got[502][2] is None
    assert got[503][:2] == got[504][:2] == ("", "")


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.org:80", 0, "response", "e1", {"etag": "e1", "content-length": "9"}),
        (2, "http://a.org/#x", 200_000, "revisit", "W/e1", {"age": "5", "content-length": "0"}),
        (3, "http://a.org/", 300_000, "response", "e2", {"etag": "e2"}),
        (4, "http://a.org/", 300_100, "revisit", "e1", {"age": "1"}),
        (5, "http://b.org/", 1, "revisit", "e1", None),
        (6, None, 1, "revisit", None, None),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, at long, kind string, etag string, headers map<string,string>")
    captures = captures.withColumns({"fetched_at": F.timestamp_seconds("at"), "last_modified": F.lit(None).cast("string"), "digest": F.lit(None).cast("string")})
    got = {r.record_id: (r.source_id, r.status, r.headers) for r in revisits.resolved_revisits(captures).collect()}
    assert got[2] == (1, "resolved", {"etag": "e1", "content-length": "9", "age": "5"})
    assert got[4][:2] == (3, "changed") and got[5][:2] == got[6][:2] == (None, "missing")


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    rows = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected")] + [(1, "chosen", 1, "assistant", "Hello"), (1, "rejected", 1, "assistant", "No"), (1, "rejected", 2, "user", None), (2, "chosen", None, None, None)]
    got = {r.pair_id: r for r in preferences.preference_examples(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert got[1].prompt == "<|user|>\nHi<|end|>\n" and [tuple(p) for p in got[1].chosen] == [("<|assistant|>\nHello<|end|>\n", True)]
    assert [p.trained for p in got[1].rejected] == [True, False] and got[2].rejected == []


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for result in (simhash.near_duplicates(docs), repeated_passages.without_repeats(docs), quality_rules.rated_documents(docs), pii.private_spans(docs, pii.learn_weights(docs))):
        assert result.count() == 0


def test_anchors_do_not_depend_on_stretches(monkeypatch):
    data = np.random.default_rng(3).integers(97, 100, 3000).astype(np.uint8)
    whole = [at.tolist() for at, _ in repeated_passages.anchors(data)]
    monkeypatch.setattr(repeated_passages, "STRETCH", 64)
    assert [sum((at.tolist() for at, _ in repeated_passages.anchors(data)), [])] == whole
