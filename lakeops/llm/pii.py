"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns give the base spans. Where several numbers stand side by side or a number is written
in another way, the patterns fail, and a semi-Markov conditional random field decides: digit groups
that follow each other form a run, every stretch of up to MAX_GROUPS groups is a candidate for each
kind, features of the whole stretch score it, and dynamic programming picks the boundaries and kinds
of the best segmentation. Base spans are fixed in it. The field learns its weights from runs of a
bounded sample of documents whose base spans explain all their groups, from rewritten copies of these
and from pairs of them side by side.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import map_batches, texts

KINDS = ("email", "ip", "card", "phone")
MAX_GROUPS = 8
SAMPLE = 20_000  # documents whose numbers the field learns from, at most
SAMPLE_RUNS = 2_000  # runs of digit groups among them, at most
STEPS = 80
FIXED = 1e6

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
RUN = re.compile(r"(?<![+(])[+(]*+[0-9](?:[\x20().+0-9-]*[0-9])?")
GROUP = re.compile(r"(?<![+(])([+(]*+)([0-9]+)")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at + 1)):
            yield "email", start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: for each kind from left to right without overlap. Matches with a
    part over 255, a wrong number of digits or a wrong check digit are dropped."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Run:
    """Neighbouring digit groups; any stretch of up to MAX_GROUPS of them is a candidate segment."""

    def __init__(self, text: str, start: int, fixed: list[Span]) -> None:
        found = list(GROUP.finditer(text))
        self.groups = [(start + m.start(), start + m.start(2), start + m.end()) for m in found]
        starts = {at: i for i, g in enumerate(self.groups) for at in (max(g[0], g[1] - 1), g[1])}
        ends = {g[2]: i + 1 for i, g in enumerate(self.groups)}
        self.gold = {(starts[a], ends[b], KINDS.index(kind)) for kind, a, b in fixed if a in starts and b in ends}
        self.covered = len({k for i, j, _ in self.gold for k in range(i, j)}) == len(found)
        self.digits = [m[2] for m in found]
        self.sizes = np.array([len(d) for d in self.digits])
        self.small = np.array([len(d) <= 3 and int(d) <= 255 for d in self.digits])
        # The characters before each group's digits: signs and brackets of its own, and what parts it from the last one.
        lead, last = [m[1] for m in found], [0, *(m.end() for m in found)]
        gap = [text[last[i] : m.start(2)] if i else "" for i, m in enumerate(found)]
        self.plus_first = np.array([p[:1] == "+" for p in lead])
        self.plus_own = np.array(["+" in p[1:] for p in lead])
        self.bare = np.array([not p for p in lead])
        self.plus, self.dots, self.blanks = (np.array([test(set(g)) for g in gap]) for test in (lambda c: "+" in c, lambda c: c == {"."}, lambda c: c <= {" ", "-"}))

    def features_of(self, width: int) -> np.ndarray:
        """Features of all segments of ``width`` groups, by their first group."""
        n = len(self.sizes) - width + 1
        sums = np.r_[0, np.cumsum(self.sizes)]
        total = sums[width:] - sums[:-width]

        def within(flags: np.ndarray, some: bool) -> np.ndarray:
            out = np.full(n, not some)
            for k in range(1, width):
                out = out | flags[k : k + n] if some else out & flags[k : k + n]
            return out

        checked = np.zeros(n)
        for i in np.flatnonzero((total >= 14) & (total <= 19)).tolist():
            checked[i] = luhn("".join(self.digits[i : i + width]))
        four = self.bare[:n] & self.small[:n] & within(self.dots & self.small, False) & (width == 4)
        last = np.full(n, width >= 3)
        for back, size in enumerate((4, 3, 3)[:width]):
            last &= self.sizes[width - 1 - back : width - 1 - back + n] == size
        columns = [
            np.ones(n),
            four,
            checked,
            total == 16,
            self.bare[:n] & within(self.blanks, False),
            (total >= 10) & (total <= 15),
            self.plus_first[:n],
            self.plus_own[:n] | within(self.plus, True),
            last,
            np.full(n, width <= 5),
        ]
        return np.column_stack(columns).astype(float)

    def expand(self) -> None:
        """All segments with the features of their kinds, to learn from short runs."""
        n = len(self.groups)
        by_width = [self.features_of(width) for width in range(1, min(n, MAX_GROUPS) + 1)]
        self.segments = [(i, j, kind) for i in range(n) for j in range(i + 1, min(n, i + MAX_GROUPS) + 1) for kind in (1, 2, 3)]
        self.features = np.zeros((len(self.segments), len(KINDS), 10))
        for k, (i, j, kind) in enumerate(self.segments):
            self.features[k, kind] = by_width[j - i - 1][i]
        self.features = self.features.reshape(len(self.segments), -1)

    def forward(self, scores: np.ndarray) -> list[float]:
        best = [0.0] + [-math.inf] * len(self.groups)
        at: dict[int, list[tuple[int, float]]] = {}
        for (i, j, _), s in zip(self.segments, scores.tolist(), strict=True):
            at.setdefault(j, []).append((i, s))
        for j in range(1, len(best)):
            values = [best[j - 1], *(best[i] + s for i, s in at[j])]
            top = max(values)
            best[j] = top + math.log(sum(math.exp(v - top) for v in values))
        return best

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Expected features over all segmentations."""
        scores = self.features @ weights
        ahead, n = self.forward(scores), len(self.groups)
        behind = [-math.inf] * n + [0.0]
        at: dict[int, list[tuple[int, float]]] = {}
        for (i, j, _), s in zip(self.segments, scores.tolist(), strict=True):
            at.setdefault(i, []).append((j, s))
        for i in range(n - 1, -1, -1):
            values = [behind[i + 1], *(behind[j] + s for j, s in at[i])]
            top = max(values)
            behind[i] = top + math.log(sum(math.exp(v - top) for v in values))
        chance = [math.exp(min(0.0, ahead[i] + s + behind[j] - ahead[n])) for (i, j, _), s in zip(self.segments, scores.tolist(), strict=True)]
        return np.array(chance) @ self.features

    def best(self, weights: np.ndarray) -> list[Span]:
        """Spans of the best segmentation; fixed spans are part of it. Memory and time grow with the groups."""
        n, weights = len(self.groups), weights.reshape(len(KINDS), -1)[1:]
        scores, kinds = [], []
        for width in range(1, min(n, MAX_GROUPS) + 1):
            each = self.features_of(width) @ weights.T
            for i, j, kind in self.gold:
                if j - i == width and kind:
                    each[i, kind - 1] += FIXED
            scores.append(each.max(axis=1).tolist())
            kinds.append(each.argmax(axis=1))
        total, back = [0.0] * (n + 1), [0] * (n + 1)
        for j in range(1, n + 1):
            top, chosen = total[j - 1], 0
            for width in range(min(j, MAX_GROUPS), 0, -1):
                value = total[j - width] + scores[width - 1][j - width]
                if value > top:
                    top, chosen = value, width
            total[j], back[j] = top, chosen
        out, j = [], n
        while j:
            i = j - back[j]
            if i < j:
                kind = KINDS[kinds[j - i - 1][i] + 1]
                out.append((kind, self.groups[i][0 if kind == "phone" else 1], self.groups[j - 1][2]))
            j = min(i, j - 1)
        return out


def _runs(text: str) -> Iterator[re.Match]:
    """Runs of digit groups that could hold an address or number."""
    for found in RUN.finditer(text):
        digits = sum(c.isdigit() for c in found[0])
        if digits >= 10 or digits >= 4 and found[0].count(".") >= 3:
            yield found


def _examples(runs: list[str]) -> list[Run]:
    """Runs that their base spans explain, rewritten copies of them and pairs side by side."""
    known = {re.sub("[0-9]", "9", r) + str(base_spans(r)): r for r in runs}
    clear = [r for r in known.values() if Run(r, 0, base_spans(r)).covered]
    out = [Run(r, 0, base_spans(r)) for r in known.values() if len(_digits(r)) < 14 or r in clear]
    for one in clear[:30]:
        (kind, _, end), *_ = base_spans(one)
        if kind == "phone" and end == len(one) and one.startswith("+"):
            out.append(Run(one[1:], 0, [("phone", 0, len(one) - 1)]))
        if kind == "card":
            wrong = one[:-1] + str((int(one[-1]) + 1) % 10)
            out.append(Run(wrong, 0, []))
        for two in clear[:10]:
            shifted = [(k, a + len(one) + 1, b + len(one) + 1) for k, a, b in base_spans(two)]
            out.append(Run(f"{one} {two}", 0, base_spans(one) + shifted))
    return out


def learn_weights(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights of the field, learned from at most ``sample`` documents, chosen by a hash of their id.

    Without any clear run all weights are such that only base spans are found."""
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    chosen = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def make():
        def work(batch):
            found = sorted({m[0] for t in texts(batch.column(0)) for m in _runs(t) if len(m[0]) < 80})
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["run"])

        return work

    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("text")
    runs = map_batches(picked, make, "run string").distinct().orderBy(F.xxhash64("run"), "run").limit(SAMPLE_RUNS).collect()
    examples = _examples([r.run for r in runs])
    for example in examples:
        example.expand()
    size = len(KINDS) * 10
    if not any(e.gold for e in examples):
        return np.full(size, -1.0)
    weights, speed = np.zeros(size), np.full(size, 1e-8)
    gold = sum(e.features[[s in e.gold for s in e.segments]].sum(axis=0) for e in examples)
    for _ in range(STEPS):
        slope = gold - sum(e.expected(weights) for e in examples) - 0.02 * weights
        speed += slope**2
        weights += 1.0 * slope / np.sqrt(speed)
    return weights


def find_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """All spans by start and kind, each with whether a fixed pattern found it."""
    base = base_spans(text)
    found = {(*s, True) for s in base}
    starts, ends = [s[1] for s in base], list(accumulate((s[2] for s in base), max))  # ends: the furthest so far
    for run in _runs(text):
        inside = base[bisect_right(ends, run.start()) : bisect_left(starts, run.end())]
        for kind, a, b in Run(run[0], run.start(), inside).best(weights):
            before = bisect_left(starts, b)
            if not before or ends[before - 1] <= a:
                found.add((kind, a, b, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def private_spans(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive, and base) of every row.

    Null, empty and clean texts have no spans. Null and repeated ids keep their rows; other columns
    are ignored; an empty table gives an empty result.
    """

    def make():
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

        def work(batch):
            spans = [[dict(zip(("kind", "start", "end", "base"), s, strict=True)) for s in find_spans(t, weights)] for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make, f"doc_id long, spans {SPANS}")


def masked_text(text: Column, weights: np.ndarray) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; null stays null."""

    def mask(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in column:
            out = []
            for text in batch.to_pylist():
                parts, done = [], 0
                for kind, a, b, _ in find_spans(text or "", weights):
                    if b > done:
                        parts += [text[done:a], f"<{kind}>"] if a >= done else []
                        done = b
                out.append("".join([*parts, text[done:]]) if parts else text)
            yield pa.array(out, pa.string())

    return F.arrow_udf(mask, "string")(text.cast("string"))
