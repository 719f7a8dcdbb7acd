"""Byte-level BPE encoding by speculation and verification, and decoding.

The longest vocabulary entries that match a word from left to right are a guess at its tokens. A
sequence of tokens is the BPE encoding of its bytes exactly if every two neighbours are: if merging
their joined bytes yields the same two tokens. All new pairs are tested at once on arrays; only words
with a failing pair are merged step by step. Words that recur are encoded once a task.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import blocks, map_batches, texts

#: How byte-level vocabularies cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 40
KNOWN_WORDS = 400_000  # distinct words that a task remembers before it starts anew
BLOCK_CHARS = 1 << 20
LONG_WORD = 64  # bytes


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: visible Latin-1 characters for
    themselves, the others in order from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``pool[s : s + n]`` of all starts and lengths, one after the other."""
    ends = np.cumsum(lengths)
    return pool[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Vocabulary:
    """Tokens, merges and added tokens of a byte-level BPE tokenizer file."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.size = max([*ids.values(), *added.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in added.items())]:
            self.bytes_of[i] = token
        self.added = added
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.born = np.full(self.size, -1)  # the rank of the merge that makes a token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in (map(as_bytes, p) for p in pairs)]).reshape(-1, 3)
        self.ranks = {(a, b): r for r, (a, b, _) in reversed(list(enumerate(merges.tolist())))}
        self.made = merges[:, 2].tolist()
        made, first = np.unique(merges[:, 2], return_index=True)
        self.left[made], self.right[made], self.born[made] = merges[first, 0], merges[first, 1], first
        codes = merges[:, 0] * self.size + merges[:, 1]
        self.codes, self.code_ranks = np.unique(codes, return_index=True)
        # Only tokens that merging builds from their own bytes are proposed.
        whole = ~self._crossed(self.left[made], self.right[made], below=self.born[made])
        real = {*made[whole].tolist(), *(i for t, i in ids.items() if len(t) == 1)}
        self.ids = {t: i for t, i in ids.items() if i in real}
        self.reach: dict[bytes, int] = {}  # the longest token after each three bytes
        for token in self.ids:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))

    def _crossed(self, one: np.ndarray, two: np.ndarray, below: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging the joined bytes of two tokens joins pieces of both, at a rank under ``below``.

        Walks back in time: the pieces at the border are undone, the later made first. Two pieces at
        the border merge if that comes before either is used up by its own token; at equal rank the
        left merge comes first."""
        one, two = one.copy(), two.copy()
        end_one, end_two = np.full(len(one), NEVER), np.full(len(one), NEVER)
        crossed, active = np.zeros(len(one), bool), np.arange(len(one))
        limit = np.broadcast_to(below, len(one))
        while len(active):
            a, b = one[active], two[active]
            code = a * self.size + b
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            rank = np.where(self.codes[at] == code, self.code_ranks[at], NEVER)
            crossed[active] = (rank < limit[active]) & (rank < end_one[active]) & (rank <= end_two[active])
            born_a, born_b = self.born[a], self.born[b]
            undo_one = born_a > born_b
            go_on = ~crossed[active] & (np.maximum(born_a, born_b) >= 0)
            ones, twos = active[undo_one & go_on], active[~undo_one & go_on]
            end_one[ones], one[ones] = self.born[one[ones]], self.right[one[ones]]
            end_two[twos], two[twos] = self.born[two[twos]], self.left[two[twos]]
            active = active[go_on]
        return crossed

    def _guess(self, word: bytes) -> list[int]:
        find, reach, out, at, end = self.ids.get, self.reach.get, [], 0, len(word)
        while at < end:
            stop = min(end, at + reach(word[at : at + 3], 2))
            while (token := find(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE: the pair of lowest rank is merged first, the leftmost of equals."""
        tokens = [self.ids[word[i : i + 1]] for i in range(len(word))]
        rank_of = self.ranks.get
        ranks = [rank_of(p, NEVER) for p in zip(tokens, tokens[1:], strict=False)]
        if len(tokens) > LONG_WORD:
            return self._merge_long(tokens, ranks)
        while ranks and (rank := min(ranks)) < NEVER:
            i = ranks.index(rank)
            tokens[i : i + 2] = [self.made[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), NEVER)
        return tokens

    def _merge_long(self, tokens: list[int], ranks: list[int]) -> list[int]:
        """The same with a heap of pairs and linked neighbours, for words of any length."""
        after = [*range(1, len(tokens)), -1]
        before = list(range(-1, len(tokens) - 1))
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank < NEVER]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if tokens[i] < 0 or j < 0 or self.ranks.get((tokens[i], tokens[j])) != rank:
                continue
            tokens[i], tokens[j], after[i] = self.made[rank], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (found := self.ranks.get((tokens[k], tokens[after[k]]))) is not None:
                    heapq.heappush(heap, (found, k))
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word."""
        guesses = [self._guess(w) for w in words]
        sizes = np.array([len(g) for g in guesses])
        flat = np.array([t for g in guesses for t in g], np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = owner[1:] == owner[:-1]
        pairs = (flat[:-1] * self.size + flat[1:])[inside]
        distinct, which = np.unique(pairs, return_inverse=True)
        fails = self._crossed(distinct // self.size, distinct % self.size)
        for i in np.unique(owner[1:][inside][fails[which]]).tolist():
            guesses[i] = self.merge(words[i])
        return guesses


class Encoder:
    """Encodes texts; remembers the tokens of the words it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.find = regex.compile(WORDS).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")") if vocabulary.added else None
        self._forget()

    def _forget(self) -> None:
        # No word mixes letters with other characters, so these marks are never words of a text.
        self.index = {f"\0x{t}": i for i, t in enumerate(self.vocabulary.added)}
        self.pool, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self._learn([[i] for i in self.vocabulary.added.values()])

    def _learn(self, tokens: list[list[int]]) -> None:
        sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
        self.lengths = np.concatenate([self.lengths, sizes])
        self.pool = np.concatenate([self.pool, np.array([i for t in tokens for i in t], np.int32)])

    def _words(self, text: str) -> list[str]:
        if self.specials is None or not self.specials.search(text):
            return self.find(text)
        parts = self.specials.split(text)
        return [w for k, p in enumerate(parts) for w in ([f"\0x{p}"] if k % 2 else self.find(p))]

    def encode(self, batch: list[str]) -> pa.ListArray:
        """Token ids of each text as an Arrow list column."""
        values, sizes = [], []
        for start, end in blocks(np.array([len(t) for t in batch]), BLOCK_CHARS):
            if len(self.index) > KNOWN_WORDS:
                self._forget()
            words = [self._words(t) for t in batch[start:end]]
            new = list(set().union(*words) - self.index.keys())
            if new:
                first = len(self.starts)
                self._learn(self.vocabulary.encode_words([w.encode() for w in new]))
                self.index.update(zip(new, range(first, first + len(new)), strict=True))
            for ws in words:
                at = np.fromiter(map(self.index.__getitem__, ws), np.int64, len(ws))
                values.append(_gather(self.pool, self.starts[at], self.lengths[at]))
                sizes.append(len(values[-1]))
        offsets = pa.array(np.r_[0, np.cumsum(sizes, dtype=np.int64)].astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *values])))


class Decoder:
    """Turns token ids back into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        sizes = np.array([len(t) for t in vocabulary.bytes_of], np.int64)
        self.pool = np.frombuffer(b"".join(vocabulary.bytes_of), np.uint8)
        self.starts, self.lengths = np.cumsum(sizes) - sizes, sizes

    def decode(self, ids: np.ndarray) -> str:
        ids = ids[(ids >= 0) & (ids < len(self.starts))]
        return _gather(self.pool, self.starts[ids], self.lengths[ids]).tobytes().decode("utf-8", "replace")


def tokenizer_file(docs: DataFrame, path: str) -> str:
    """The content of a tokenizer file: read by Spark, so any store that the cluster reads will do."""
    uri = path if ":" in path else f"file://{path}"
    return docs.sparkSession.sparkContext.wholeTextFiles(uri).first()[1]


def encoded_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``token_ids`` (array of int) and ``decoded`` (the text that the ids stand for).

    ``tokenizer`` is the content of a byte-level BPE tokenizer file. Texts are encoded whole, strings
    of added tokens as those tokens, without tokens around the text. Null texts are empty; an empty
    text has no tokens. Null and repeated ids keep their rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        vocabulary = Vocabulary(shared.value)
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)

        def work(batch):
            all_texts = texts(batch.column(1))
            for start, end in blocks(np.array([len(t) for t in all_texts]), 4 * BLOCK_CHARS):
                ids = encoder.encode(all_texts[start:end])
                flat, at = ids.values.to_numpy(), ids.offsets.to_numpy()
                decoded = [decoder.decode(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], ids, pa.array(decoded, pa.string())], ["doc_id", "token_ids", "decoded"])

        return work

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(source, make, "doc_id long, token_ids array<int>, decoded string")
