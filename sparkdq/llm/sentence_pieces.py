"""SentencePiece encoding and decoding that knows which source bytes every piece covers.

A text is normalised first: at each place the longest prefix that the model's compiled
character map knows is replaced, and the source offset of every normalised byte is recorded.
The segmentation of the normalised text into pieces then projects back to byte spans of the
original text, also where normalisation changed its length.

Texts repeat words, and no piece of the usual vocabularies goes on after a word end, so that
words can be encoded by themselves; each task encodes a word once while it remembers it.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"  # how pieces write a space
_BPE = 2  # model type
_WORD = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 bytes, then replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def __bool__(self) -> bool:
        return bool(self.units)

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[start:]``."""
        if not self.units:
            return None
        found, node = None, self._children(self.units[0])
        for end in range(start, len(text)):
            node ^= text[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._children(unit)
            if unit & 256:
                found = end + 1 - start, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, at = found
        return length, self.replacements[at:self.replacements.index(b"\0", at)]


class WordIds:
    """Token ids of texts, packed as 32-bit numbers; a word is encoded once while remembered."""

    def __init__(self, split: Callable[[str], list[str]],
                 encode: Callable[[list[str]], list[list[int]]], most_words: int = 200_000):
        self.split, self.encode, self.most_words = split, encode, most_words
        self.known: dict[str, bytes] = {}

    def of(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > self.most_words:
            self.known.clear()
        parts = list(map(self.split, texts))
        new = list(set().union(*parts) - self.known.keys())
        self.known.update(zip(new, [array("i", ids).tobytes() for ids in self.encode(new)]))
        return (b"".join(map(self.known.__getitem__, words)) for words in parts)


class PieceEncoder:
    """The pieces of texts by a serialized model, and the source text that each covers."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if (proto.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces
                or any(p.type == p.USER_DEFINED for p in proto.pieces)):
            raise ValueError("models with spaces behind words or user-defined pieces")
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.by_word = not (
            self.map or self.trim or not self.prefix or proto.trainer_spec.model_type != _BPE
            or any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces))
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode())
                               for p in proto.pieces], "i4")
        self.spaces = np.array([p.piece.count(SPACE) for p in proto.pieces], "i4")
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == p.UNKNOWN), -1)
        # The same pieces for text that is normalised already.
        rules.precompiled_charsmap, rules.add_dummy_prefix = b"", False
        rules.remove_extra_whitespaces = False
        self.pieces = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def split(self, text: str) -> list[str]:
        """Parts of a text that can be encoded by themselves: words with the spaces before
        them, the first with the space that the model adds; else the whole text."""
        return _WORD.findall(" " + text) if text and self.by_word else [text]

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Ids of such parts."""
        return self.pieces.encode([part.replace(" ", SPACE) if self.by_word
                                   else self.normalise(part)[0] for part in parts], num_threads=1)

    def normalise(self, text: str) -> tuple[str, list[int]]:
        """The normalised text and, for each of its bytes, the source bytes used up behind it.

        Unchanged characters keep their own bytes; a replacement uses up its source at its end.
        """
        source, mark = text.encode(), SPACE.encode()
        out, used, at, after_space = bytearray(), [], 0, self.trim
        while at < len(source):
            length = 1 + (source[at] > 0xBF) + (source[at] > 0xDF) + (source[at] > 0xEF)
            length, new = self.map.longest_prefix(source, at) or (length, source[at:at + length])
            if after_space:
                new = new.lstrip(b" ")
            if new:
                after_space = self.trim and new.endswith(b" ")
            kept = new == source[at:at + length] and new != b" "
            new = new.replace(b" ", mark)
            out += new
            used += (range(at + 1, at + length + 1) if kept
                     else [at] * (len(new) - 1) + [at + length] * bool(new))
            at += length
        while self.trim and out.endswith(mark):
            del out[-len(mark):], used[-len(mark):]
        if out and self.prefix:
            return SPACE + out.decode(), [0] * len(mark) + used
        return out.decode(), used

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The byte of the source text at which each of its pieces ends."""
        known = self.unknown not in ids
        if self.by_word and known and SPACE not in text:  # a space is one byte in the source
            return np.cumsum(self.sizes[ids] - 2 * self.spaces[ids], dtype="i4") - 1
        normal, used = self.normalise(text)
        sizes = self.sizes[ids]
        if not known:  # only the text tells how long an unknown piece is
            pieces = self.pieces.encode(normal, out_type=str)
            sizes = [len(piece.encode()) if i == self.unknown else size
                     for i, size, piece in zip(ids, sizes, pieces)]
        return np.array([0, *used], "i4")[np.cumsum(sizes, dtype="i8")]


def slices(texts: pa.Array, most_chars: int = 1 << 19) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``most_chars`` together, with the place of the first."""
    start, part, size = 0, [], 0
    for place, text in enumerate(texts):
        part.append(text.as_py() or "")
        size += len(part[-1]) + 1
        if size > most_chars:
            yield start, part
            start, part, size = place + 1, [], 0
    if part:
        yield start, part


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(model)
    words = WordIds(encoder.split, encoder.encode)
    end_id = np.array([encoder.pieces.eos_id()], "i4").tobytes()
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            ids = list(words.of(texts))
            ends = [encoder.ends(text, np.frombuffer(packed, "i4")).tobytes()
                    + np.array([len(text.encode())], "i4").tobytes()
                    for text, packed in zip(texts, ids)]
            counts = pa.array([len(i) // 4 + 1 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), counts,
                 _lists([packed + end_id for packed in ids]), _lists(ends)],
                ["id", "n_tokens", "ids", "ends"])


def _lists(packed: list[bytes]) -> pa.ListArray:
    """Packed 32-bit numbers as lists."""
    starts = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype="i4")
    return pa.ListArray.from_arrays(starts, np.frombuffer(b"".join(packed), "i4"))


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_tokens, ids, ends``; the end id of the model comes last.

    ``ids`` are those of the SentencePiece library.  Piece k covers the bytes of the UTF-8 text
    from ``ends[k - 1]`` (0 for the first) to ``ends[k]``.  Where several pieces stand for one
    replaced character, the last one covers it; source text of which normalisation leaves
    nothing belongs to the piece behind it, or to the end id.

    Null and empty texts have the end id only.  Repeated rows are encoded each, other columns
    are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    encoded = rows.mapInArrow(partial(_encode, model=model),
                              f"id {id_type}, n_tokens bigint, ids array<int>, ends array<int>")
    return encoded.withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def decode(ids: Column, model: bytes) -> Column:
    """The text that ids stand for; null stays null."""
    @F.pandas_udf("string")
    def join(column: pd.Series) -> pd.Series:
        text = _processor(model).decode  # row by row, as lists of ids take much memory
        return column.map(lambda row: None if row is None else text(row.tolist()) if len(row) else "")

    return join(ids)
