"""Byte-level BPE encoding and decoding with the ranks of an existing vocabulary.

A text is split into pieces by the vocabulary's pattern, and each piece is encoded by itself:
from its single bytes on, the neighbours whose joint bytes have the lowest rank are joined, the
leftmost first.  A task encodes a piece once while it remembers it, so nothing is shuffled and
one Python worker a core does all the work.  Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.sources.storage import stored

# How vocabularies of this family split a text: contractions, words, numbers and other
# characters, each with the space before it, and white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Unicode white space as a character class.
_WHITE = "\t-\r \x85\xa0  -     　"
# White space splits the same way in a text and in its chunks, and a chunk repeats more often
# than a text: the full pattern runs once per distinct chunk.
CHUNK = re.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: base64 bytes and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece.

    The heap holds the pairs of neighbours that have a rank as ``(rank, start, end)``; pairs that
    a join has changed are passed over when their turn comes.  The work grows with ``n log n``.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get = len(piece), ranks.get
    ends = list(range(1, size + 1))  # of the token that starts here; ``size`` inside a token
    before = list(range(-1, size))  # where the token in front of this one starts
    pairs = [(rank, start, start + 2) for start in range(size - 1)
             if (rank := get(piece[start:start + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle], before[end] = end, size, start
        if end < size and (rank := get(piece[start:ends[end]])) is not None:
            heappush(pairs, (rank, start, ends[end]))
        if start and (rank := get(piece[before[start]:end])) is not None:
            heappush(pairs, (rank, before[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:ends[start]]])
        start = ends[start]
    return ids


class TextEncoder:
    """Packed token ids of texts; remembers up to ``most_pieces`` pieces and as many chunks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, most_pieces: int = 100_000):
        self.pieces, self.most_pieces = regex.compile(pattern).findall, most_pieces
        self.ids_of = lru_cache(most_pieces)(
            lambda piece: array("I", encode_piece(piece.encode(), ranks)).tobytes())
        self.known: dict[str, bytes] = {}

    def _add(self, chunk: str) -> bytes:
        packed = self.known[chunk] = b"".join(map(self.ids_of, self.pieces(chunk)))
        return packed

    def of(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.most_pieces:
            self.known.clear()
        get, add = self.known.get, self._add
        return b"".join([get(chunk) or add(chunk) for chunk in CHUNK.findall(text)])


def _encode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], pattern: str,
            chunk_chars: int, most_pieces: int) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(ranks, pattern, most_pieces)
    for batch in batches:
        done, packed, size = 0, [], 0
        for place, text in enumerate(batch.column(1), 1):
            text = text.as_py() or ""
            packed.append(encoder.of(text))
            size += len(text)
            if size >= chunk_chars or place == batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(packed)),
                     pa.array([len(p) // 4 for p in packed], pa.int64()),
                     pa.array(packed, pa.binary())], ["id", "n_tokens", "tokens"])
                done, packed, size = place, [], 0


@contextmanager
def _batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at a time to Python in the jobs run inside the block."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
           text_col: str = "text", pattern: str = PATTERN, chunk_chars: int = 1 << 19,
           most_pieces: int = 100_000, batch_rows: int = 256) -> DataFrame:
    """One row per document, written to shared storage: ``id_col, n_tokens, tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the layout of token
    files.  ``ranks`` must have all single bytes.  Texts that look like special tokens are
    ordinary text.  Null and empty texts have no tokens; repeated rows are encoded each; other
    columns are ignored; an empty table gives no rows.  A task reads ``batch_rows`` texts at a time,
    hands on the tokens of about ``chunk_chars`` characters, and remembers ``most_pieces`` pieces.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    tokens = rows.mapInArrow(partial(
        _encode, ranks=ranks, pattern=pattern, chunk_chars=chunk_chars, most_pieces=most_pieces),
        f"id {id_type}, n_tokens bigint, tokens binary")
    with _batches_of(docs.sparkSession, batch_rows):
        return stored(tokens.withColumnRenamed("id", id_col), "tokens")


def decode(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for; null stays null."""
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token

    @F.pandas_udf("binary")
    def join(column: pd.Series) -> pd.Series:
        return column.map(lambda ids: None if ids is None else b"".join(
            [pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]))

    return join(tokens)
