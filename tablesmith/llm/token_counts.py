"""Token counts of whole texts for a byte-level BPE tokenizer.

Most pieces of a text are vocabulary strings that encode as exactly one
token. Which strings do is proved once, by running the tokenizer's merges on
every vocabulary entry. Counting a text is then a table lookup per piece;
only pieces outside the table run the merges, once per piece and worker.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The split pattern of the byte-level pre-tokenizer.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters whose class is the same in every Unicode version in use. Texts
#: with others are split by the tokenizer itself.
RARE = re.compile("[^\x00-՗ -⁯　-鿿]")
#: Pieces remembered per worker before the memory is emptied.
REMEMBERED = 1_000_000
#: Longer pieces are counted but not remembered.
LONGEST_REMEMBERED = 64


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary:
    printable Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(rest)) for b in range(256)}


def whole_tokens(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that are one piece of text and encode as one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    to_byte = {letter: b for b, letter in byte_letters().items()}
    special = {x["content"] for x in json.loads(tokenizer_json)["added_tokens"]}
    found = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if entry in special or not all(c in to_byte for c in entry):
            continue
        try:
            text = bytes(to_byte[c] for c in entry).decode()
        except UnicodeDecodeError:
            continue
        if PIECES.fullmatch(text) and len(tokenizer.model.tokenize(entry)) == 1:
            found.append(text)
    return found


class PieceSizes(dict):
    """Tokens per piece: one for the proven strings, merged on first sight for the rest."""

    def __init__(self, tokenizer: Tokenizer, proven: list[str]):
        super().__init__(dict.fromkeys(proven, 1))
        self.tokenizer, self.proven, self.letters = tokenizer, proven, byte_letters()

    def __missing__(self, piece: str) -> int:
        entry = piece.encode().decode("latin-1").translate(self.letters)
        n = len(self.tokenizer.model.tokenize(entry))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self.proven, 1))
            self[piece] = n
        return n


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str, proven: tuple[str, ...]):
    config = json.loads(tokenizer_json)
    splitter = config["pre_tokenizer"] or {}
    if config["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError("a byte-level tokenizer without normalizer and prefix space is needed")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    sizes = PieceSizes(tokenizer, proven)
    special = regex.compile("|".join(regex.escape(x["content"]) for x in config["added_tokens"]) or "(?!)")

    def pieces(text: str) -> list[str]:
        if RARE.search(text):
            return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return PIECES.findall(text)

    def count(text: str) -> int:
        parts = special.split(text)
        return len(parts) - 1 + sum(sum(map(sizes.__getitem__, pieces(part))) for part in parts)

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer_json`` is the content of a tokenizer file. Special strings in
    a text count as one token, as the tokenizer does by default; no begin or
    end token is added. A null text counts as empty (0, 0). Rows are kept one
    for one, repeated rows and null ids included; other columns are ignored.
    """
    spark = docs.sparkSession
    # Bounded by the vocabulary file, whatever the size of the input.
    shared = spark.sparkContext.broadcast((tokenizer_json, tuple(whole_tokens(tokenizer_json))))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(*shared.value)
        for batch in batches:
            texts = batch.column(1)
            n_bytes = pa.compute.binary_length(texts).cast(pa.int64())
            n_tokens = pa.array((count(t.as_py()) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["id", "n_bytes", "n_tokens"])

    id_type = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(counted, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return out.withColumnRenamed("id", id_col)
