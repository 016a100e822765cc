"""Hidden Markov language model.

Latent states emit word classes; within its class a word has its share of
the training counts. Baum-Welch sums over all partitions train the states,
and a scaled forward recursion gives the exact probability of each text.

Texts are first stored in chunks of word numbers with the chunk's own word
list. Counts are summed per word over all chunks and go back only to the
chunks that use the word, so no task needs the whole vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.llm.sums import PART, add_rows, split_rows
from tablesmith.session import materialize

CLASSES = 16384
#: No word is empty, so this stands for the end of a text.
END = b""
CHUNK_TOKENS = 2_000_000
#: Training texts are cut into pieces of this many tokens.
PIECE = 128
PIECES_AT_ONCE = 4096
#: Pieces from which the first guess of the states is made, and its rounds.
FIRST_PIECES, FIRST_ROUNDS = 4096, 20


def word_class(word: bytes) -> int:
    """Short words have a class of their own, others share one with words of the same ending."""
    if word == END:
        return CLASSES - 1
    return zlib.crc32(word if len(word) <= 4 else b"~" + word[-3:]) % (CLASSES - 1)


def encode_chunks(docs: DataFrame, id_col: str, text_col: str, training: Column) -> DataFrame:
    """Texts as word numbers, many to a row, stored once."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    kind = rows.schema["id"].dataType.simpleString()

    def chunk(ids: list, flags: list, sizes: list, words: list, id_type: pa.DataType) -> pa.RecordBatch:
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        tokens = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        used = np.bincount(tokens[np.repeat(np.array(flags), sizes)], minlength=len(numbers)).astype(np.int64)
        classes = np.fromiter(map(word_class, numbers), np.int32, len(numbers))
        values = [ids], [np.array(sizes, np.int32).tobytes()], [np.array(flags, bool).tobytes()], [tokens.tobytes()], [list(numbers)], [used], [classes]
        types = (pa.list_(id_type), pa.binary(), pa.binary(), pa.large_binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int32()))
        names = ["ids", "sizes", "flags", "tokens", "words", "used", "classes"]
        arrays = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
        arrays[3] = arrays[3].cast(pa.binary())
        return pa.RecordBatch.from_arrays(arrays, names)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, flags, sizes, words, id_type = [], [], [], [], None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for i, text, flag in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before = len(words)
                words += text.lower().split()  # bytes: A-Z and ASCII white space only
                words.append(END)
                ids.append(i)
                flags.append(flag)
                sizes.append(len(words) - before)
                if len(words) >= CHUNK_TOKENS:
                    yield chunk(ids, flags, sizes, words, id_type)
                    ids, flags, sizes, words = [], [], [], []
        if ids:
            yield chunk(ids, flags, sizes, words, id_type)

    schema = (f"ids array<{kind}>, sizes binary, flags binary, tokens binary, words array<binary>, "
              "used array<bigint>, classes array<int>")
    return materialize(rows.mapInArrow(encoded, schema).withColumn("chunk", F.monotonically_increasing_id()), "word-chunks")


@dataclass(frozen=True)
class States:
    """Start and transition probabilities, and each state's class probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @staticmethod
    def guess(n: int) -> States:
        draw = np.random.default_rng(11)
        emits = draw.gamma(2.0, size=(n, CLASSES))
        return States(np.full(n, 1 / n), np.full((n, n), 0.05 / n) + 0.95 * np.eye(n), emits / emits.sum(axis=1, keepdims=True))

    @staticmethod
    def of_sums(sums: np.ndarray) -> States:
        """Maximisation: normalised sums, smoothed so that every class stays possible."""
        n = len(sums)
        total = sums[:, :CLASSES].sum(axis=0) + 0.1
        emits = sums[:, :CLASSES] + 20 * total / total.sum()
        moves, start = sums[:, CLASSES:CLASSES + n] + 0.1, sums[:, -1] + 0.1
        return States(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))

    def expected(self, pieces: np.ndarray) -> np.ndarray:
        """Expected emissions, moves and starts of each state, over pieces of
        classes (one row each, -1 past the end)."""
        n = len(self.start)
        sums = np.zeros((n, CLASSES + n + 1))
        emits = np.vstack([self.emits.T, np.ones(n)]).astype(np.float32)
        moves = self.moves.astype(np.float32)
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            x = np.ascontiguousarray(pieces[at:at + PIECES_AT_ONCE].T)
            e, inside = emits[x], (x >= 0).astype(np.float32)[:, :, None]
            forward, scale = np.empty_like(e), np.empty((*x.shape, 1), np.float32)
            now = np.broadcast_to(self.start.astype(np.float32), e[0].shape)
            for t in range(len(x)):
                now = (now if t == 0 else now @ moves) * e[t]
                scale[t] = now.sum(axis=1, keepdims=True)
                now = forward[t] = now / scale[t]
            back = np.ones_like(now)
            for t in range(len(x) - 1, -1, -1):
                share = forward[t] * back * inside[t]
                forward[t] = share / np.maximum(share.sum(axis=1, keepdims=True), 1e-30) * inside[t]
                if t:
                    ahead = back * e[t] / scale[t] * inside[t]
                    # The step before still holds its forward probabilities.
                    sums[:, CLASSES:CLASSES + n] += self.moves * (forward[t - 1].T @ ahead)
                    back = np.where(inside[t] > 0, ahead @ moves.T, 1.0).astype(np.float32)
            sums[:, -1] += forward[0].sum(axis=0)
            real = x >= 0
            for s in range(n):
                sums[s, :CLASSES] += np.bincount(x[real], forward[..., s][real], CLASSES)
        return sums

    def text_logs(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log probability of each text's class sequence."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes_ = (np.cumsum(sizes) - sizes)[order], sizes[order]
        emits, logs = np.ascontiguousarray(self.emits.T), np.zeros(len(sizes))
        now = np.broadcast_to(self.start, (len(sizes), len(self.start)))
        live = len(sizes)
        for t in range(int(sizes_[0]) if len(sizes) else 0):
            while sizes_[live - 1] <= t:
                live -= 1
            now = (now[:live] if t == 0 else now[:live] @ self.moves) * emits[classes[starts[:live] + t]]
            scale = now.sum(axis=1)
            logs[:live] += np.log(scale)
            now = now / scale[:, None]
        out = np.empty(len(sizes))
        out[order] = logs
        return out


def training_pieces(sizes: bytes, flags: bytes, tokens: bytes, classes: np.ndarray) -> np.ndarray:
    """Classes of the training texts of a chunk, cut into pieces."""
    n, used = np.frombuffer(sizes, np.int32), np.frombuffer(flags, bool)
    x = classes[np.frombuffer(tokens, np.int32)[np.repeat(used, n)]]
    n = n[used].astype(np.int64)
    pieces = -(-n // PIECE)
    first = np.cumsum(pieces) - pieces
    out = np.full((int(pieces.sum()), PIECE), -1, np.int32)
    place = np.arange(len(x)) - np.repeat(np.cumsum(n) - n, n)
    out[np.repeat(first, n) + place // PIECE, place % PIECE] = x
    return out


def train_states(chunks: DataFrame, pieces: int, states: int = 8, rounds: int = 2) -> States:
    """Baum-Welch over every training text, ``rounds`` times.

    The first guess comes from about ``FIRST_PIECES`` pieces drawn evenly from
    all training texts, of which there are at most ``pieces``; it only decides
    where the full rounds start.
    """
    share = FIRST_PIECES / max(pieces, 1)
    data = chunks.select("sizes", "flags", "tokens", "classes")

    def pieces_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for i in range(len(batch)):
            yield training_pieces(*(batch.column(k)[i].as_py() for k in range(3)), batch.column(3)[i].values.to_numpy())

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in pieces_of(batch):
                chosen = np.random.default_rng(zlib.crc32(pieces.tobytes())).random(len(pieces)) < share
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in pieces[chosen]], pa.binary())], ["piece"])

    first = sorted(r.piece for r in data.mapInArrow(drawn, "piece binary").collect())
    model = States.guess(states)
    if not first:
        return model
    sample = np.array([np.frombuffer(piece, np.int32) for piece in first])
    for _ in range(FIRST_ROUNDS):
        model = States.of_sums(model.expected(sample))
    width = CLASSES + states + 1

    for _ in range(rounds):
        def summed(batches: Iterator[pa.RecordBatch], model: States = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((states, width))
            for batch in batches:
                for pieces in pieces_of(batch):
                    total += model.expected(pieces)
            yield split_rows(total)

        model = States.of_sums(add_rows(data.mapInArrow(summed, PART), (states, width)))
    return model


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                states: int = 8, rounds: int = 2) -> DataFrame:
    """Log10 probability of every text under a model trained on the rows where
    ``training`` holds.

    Words are split at ASCII white space, with A-Z in lower case; each text
    ends with an end token. Returns ``id_col``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-one word
    frequencies) and ``score``. A word unseen in training counts as one more
    word of its class. Null texts count as empty: one end token. Rows stay
    one for one. Without training rows all words are unseen.
    """
    chunks = encode_chunks(docs, id_col, text_col, training)
    entry = F.posexplode(F.arrays_zip("words", "used", "classes")).alias("place", "w")
    words = chunks.select("chunk", entry).select("chunk", "place", "w.words", "w.used", "w.classes")
    same = Window.partitionBy("words")
    counts = materialize(words.select(
        "chunk", "place", "classes", F.sum("used").over(same).alias("n"),
        (F.min("chunk").over(same) == F.col("chunk")).alias("first")), "word-counts")
    # At most one row per class.
    totals = counts.filter("first and n > 0").groupBy("classes").agg(F.sum("n"), F.count("*")).collect()
    in_class = np.zeros((2, CLASSES))
    for c, n, v in totals:
        in_class[:, c] = n, v
    n_all, v_all = (int(x) for x in in_class.sum(axis=1))
    # Every training text has one end token.
    pieces = n_all // PIECE + int(in_class[0, CLASSES - 1])
    model = train_states(chunks, pieces, states, rounds)
    id_type = chunks.schema["ids"].dataType.elementType.simpleString()
    names = ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        row = {k: left[k][0] for k in ("ids", "sizes", "tokens", "classes")}
        sizes, tokens = np.frombuffer(row["sizes"].as_py(), np.int32), np.frombuffer(row["tokens"].as_py(), np.int32)
        classes = row["classes"].values.to_numpy()
        seen = np.zeros(len(classes))
        seen[right["place"].to_numpy()] = right["n"].to_numpy()
        starts = np.cumsum(sizes) - sizes
        known = np.add.reduceat((seen > 0)[tokens].astype(np.int64), starts)
        base = np.add.reduceat(np.log10((seen + 1) / (n_all + v_all + 1))[tokens], starts)
        own = np.log10((seen + 1) / (in_class.sum(axis=0) + 1)[classes])
        score = np.add.reduceat(own[tokens], starts) + model.text_logs(classes[tokens], sizes) / np.log(10)
        values = [row["ids"].values, sizes.astype(np.int64), known, np.full(len(sizes), n_all), base, score]
        return pa.table([pa.array(v) if isinstance(v, np.ndarray) else v for v in values], names)

    out = chunks.select("chunk", "ids", "sizes", "tokens", "classes").groupBy("chunk").cogroup(
        counts.select("chunk", "place", "n").groupBy("chunk")).applyInArrow(
        scored, f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return out.withColumnRenamed("id", id_col)
