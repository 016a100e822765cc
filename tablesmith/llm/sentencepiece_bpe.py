"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Texts are cut into words that no vocabulary piece crosses. The distinct new
words of a batch lie in one flat array of symbols. In each round every word
merges its best-ranked adjacent pair, all non-overlapping occurrences at
once from the left, and the array is compacted, until no word has a pair
left. Words already encoded are remembered, so a text is assembled from
stored runs of ids.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NO_RANK = np.int64(2**62)
#: Words remembered per worker before the memory is emptied.
REMEMBERED = 300_000
#: Few enough that a task's word lists stay small.
TEXTS_AT_ONCE = 250
#: Longer words go through a priority queue, which merges in the same order
#: but needs no full pass for each merge.
LONG_WORD = 256


class Gather:
    """Runs of values stored one after another, addressed by run number."""

    def __init__(self, dtype):
        self.values, self.starts, self.sizes = np.zeros(0, dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.values = np.concatenate([self.values, values])

    def take(self, runs: np.ndarray) -> np.ndarray:
        """The values of ``runs``, in order, joined."""
        sizes = self.sizes[runs]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[runs] - (ends - sizes), sizes)
        return self.values[shift + np.arange(len(shift))]


class PieceModel:
    """Merge tables of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.lib.get_piece_size()
        reserved = [self.lib.is_control(i) or self.lib.is_unknown(i) or self.lib.is_byte(i) for i in range(n)]
        pieces = {self.lib.id_to_piece(i): i for i in range(n) if not reserved[i]}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("pieces that cross word or line ends are not supported")
        scores = np.array([self.lib.get_score(i) for i in range(n)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.byte_ids = np.array([self.lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # Symbols are piece ids; characters outside the vocabulary follow them.
        self.n = n
        self.of_char = np.arange(n, n + 0x110000, dtype=np.int32)
        for p, i in pieces.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        pairs = {}
        stable = np.ones(n, bool)
        for p, i in pieces.items():
            for k in range(1, len(p)):
                a, b = pieces.get(p[:k]), pieces.get(p[k:])
                if a is not None and b is not None:
                    pairs[a << 21 | b] = i
                for part in (a, b):
                    if part is not None and self.rank[i] <= self.rank[part]:
                        stable[part] = False
        # After merging a stable piece no new pair comes before its other
        # occurrences, so these can merge in the same round.
        self.stable, self.pairs = stable, pairs
        self.slots = 1 << (4 * len(pairs)).bit_length()
        self.keys, self.merged = np.full(self.slots, -1, np.int64), np.full(self.slots, -1, np.int32)
        keys, values = np.fromiter(pairs, np.int64), np.fromiter(pairs.values(), np.int32)
        self.probes, at = 0, self._slot(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]
            won = self.keys[at] == keys
            self.merged[at[won]] = values[won]
            keys, values, at = keys[~won], values[~won], (at[~won] + 1) % self.slots
            self.probes += 1
        text = [self.lib.id_to_piece(i).encode() if not reserved[i] else b"" for i in range(n)]
        for b, i in enumerate(self.byte_ids):
            text[i] = bytes([b])
        text = [t.replace(SPACE.encode(), b" ") for t in text]
        self.surface = Gather(np.uint8)
        self.surface.add(np.frombuffer(b"".join(text), np.uint8), np.array([len(t) for t in text]))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.slots.bit_length() + 1)).astype(np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1."""
        keys = left.astype(np.int64) << 21 | right
        at = self._slot(keys)
        found = np.where(self.keys[at] == keys, self.merged[at], -1)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) % self.slots
            here = self.keys[at[open_]]
            hit = here == keys[open_]
            found[open_[hit]] = self.merged[at[open_[hit]]]
            open_ = open_[~hit & (here != -1)]
        return found

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words, joined, and how many each word has."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        made = np.full(len(symbols), -1, np.int32)
        made[:-1] = np.where(word[:-1] == word[1:], self.merge_of(symbols[:-1], symbols[1:]), -1)
        while len(symbols):
            rank = np.where(made >= 0, self.rank[made], NO_RANK)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(first, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, first), lengths)
            live = best < NO_RANK
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(word[~live])
                symbols, word, made, rank, best = symbols[live], word[live], made[live], rank[live], best[live]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # Of touching pairs every second one merges, from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            leftmost = np.diff(word[at], prepend=-1) != 0
            at = at[(place % 2 == 0) & (self.stable[made[at]] | leftmost)]
            symbols[at] = made[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, word, made = symbols[keep], word[keep], made[keep]
            near = np.zeros(len(symbols), bool)
            near[at] = near[at[at > 0] - 1] = True
            changed = np.flatnonzero(near)
            last = changed == len(symbols) - 1
            made[changed[last]] = -1
            changed = changed[~last]
            same = word[changed] == word[changed + 1]
            made[changed] = np.where(same, self.merge_of(symbols[changed], symbols[changed + 1]), -1)
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))

    def merge_long(self, word: str) -> np.ndarray:
        """Final symbols of one long word, best and then leftmost pair first."""
        symbols = self.of_char[np.frombuffer(word.encode("utf-32-le"), np.uint32)].tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                made = self.pairs.get(symbols[i] << 21 | symbols[after[i]])
                if made is not None:
                    heapq.heappush(queue, (int(self.rank[made]), i, symbols[i], symbols[after[i]]))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = self.pairs[left << 21 | right], -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([s for s in symbols if s >= 0], np.int32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, joined, and how many each word has; characters
        outside the vocabulary become the ids of their bytes."""
        parts, sizes = [], []
        short = [w for w in words if len(w) <= LONG_WORD]
        flat, n = self.merge_words(short) if short else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        if len(short) == len(words):
            parts, sizes = [flat], n
        else:
            ends, i = np.cumsum(n), 0
            for w in words:
                part = self.merge_long(w) if len(w) > LONG_WORD else flat[ends[i] - n[i]:ends[i]]
                i += len(w) <= LONG_WORD
                parts.append(part)
                sizes.append(len(part))
        flat, sizes = np.concatenate(parts), np.array(sizes, np.int64)
        unknown = np.flatnonzero(flat >= self.n)
        if not len(unknown):
            return flat, sizes
        chars = [chr(c).encode() for c in (flat[unknown] - self.n).tolist()]
        extra = np.ones(len(flat), np.int64)
        extra[unknown] = [len(c) for c in chars]
        ids = np.repeat(flat, extra)
        ids[np.repeat(flat >= self.n, extra)] = self.byte_ids[np.frombuffer(b"".join(chars), np.uint8)]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        return ids, np.bincount(owner, weights=extra, minlength=len(sizes)).astype(np.int64)


class Codec:
    """Encodes and decodes batches of texts, remembering encoded words."""

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        self.cut = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.runs = Gather(np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self._forget()
        words = [self.cut.findall(t) for t in self.model.lib.normalize(texts)]
        new = list(set(chain.from_iterable(words)) - self.known.keys())
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.runs.add(*self.model.encode_words(new))
        runs = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(ws) for ws in words])
        sizes = np.bincount(owner, weights=self.runs.sizes[runs], minlength=len(texts)).astype(np.int64)
        return self.runs.take(runs), sizes

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The text of each run of ids, without the space put before its first word."""
        raw = self.model.surface.take(ids).tobytes()
        ends = np.concatenate([[0], np.cumsum(self.model.surface.sizes[ids])])[np.cumsum(sizes)].tolist()
        texts, start = [], 0
        for end in ends:
            texts.append(raw[start:end].decode("utf-8", "replace").removeprefix(" "))
            start = end
        return texts


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def encode_decode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` (array<int>) and ``decoded`` (the text the ids stand for).

    ``model`` is the content of a SentencePiece BPE model file. No begin or
    end id is added. A null text counts as empty: no ids and an empty text.
    Rows are kept one for one; other columns are ignored.
    """
    # Bounded by the model file, whatever the size of the input.
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids, sizes = codec.encode(part.column(1).to_pylist())
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                texts = pa.array(codec.decode(ids, sizes), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, texts], ["id", "ids", "decoded"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(coded, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
