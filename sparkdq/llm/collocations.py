"""Collocations: phrases whose words stand together far more often than chance would put them.

Counting every phrase of a corpus is out of proportion to what is wanted, so words and pairs of
neighbours come first: a phrase is frequent only if all its words and pairs are.  Slices of the
corpus hold their words as numbers.  Their words and pairs are counted by hash over all slices,
each slice learns which of its own are frequent, and only phrases made of those are counted in
the end.  Equal hashes can let a rare pair through, which costs time; nothing frequent is lost.

Scoring needs the counts of what stands left and right of each cut through a phrase, and of the
longer phrases around it.  The counts are kept as two streams, in prefix order and in suffix
order, and joined by merging sorted streams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkdq.sources.storage import stored

_BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes on over these
_PLAIN = bytes.maketrans(_BREAKS + ascii_uppercase.encode(),  # one mark for all breaks
                         b"." * len(_BREAKS) + ascii_lowercase.encode())
_SLICE_BITS = 20  # of a slice's number: its place within the task
_PART_WORDS = 1 << 21  # words of text for each part of the hashes: what one task counts at once
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that tells a pair from its reverse


def _words(text: bytes) -> list[bytes]:
    """Words with A-Z lowered, and ``.`` for each break."""
    return text.translate(_PLAIN).replace(b".", b" . ").split()


class _Numbers(dict):
    """Numbers words from 1 in order of appearance; breaks are 0."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _pack(numbers: np.ndarray) -> bytes:
    return numbers.size.to_bytes(8, "little") + pa.compress(
        numbers.astype("<i4").tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], 4 * size, "zstd"), "<i4")


def _number_words(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of texts of one language: distinct words, the text in numbers, and its length."""
    task, done = TaskContext.get().partitionId(), 0
    slices: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        nonlocal done
        for lang, (numbers, parts) in slices.items():
            codes, words = np.concatenate(parts), list(numbers)[1:]
            done += 1
            if done >> _SLICE_BITS:
                raise ValueError("too many slices in a task")
            yield pa.RecordBatch.from_arrays(
                [pa.array([task << _SLICE_BITS | done]), pa.array([lang]),
                 pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                 pa.array([_pack(codes)]), pa.array([np.count_nonzero(codes)])],
                ["slice", "lang", "words", "codes", "n"])
        slices.clear()

    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            numbers, parts = slices.setdefault(lang.as_py(), (_Numbers(), []))
            words = _words(text.as_py())
            parts.append(np.fromiter(map(numbers.__getitem__, words), "i4", len(words)))
            parts.append(np.zeros(1, "i4"))
            size += len(text.as_py()) + 1
            if size > slice_bytes:
                yield from rows()
                size = 0
    yield from rows()


def _word_hashes(lang: str, words: list[str]) -> np.ndarray:
    """Hashes of a slice's words by their numbers; the same in every slice of a language."""
    hashes = pd.util.hash_array(np.array([lang, *words], object), categorize=False)
    hashes[1:] ^= hashes[0]
    return hashes


def _pair_hashes(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return hashes[codes[:-1]] * _MIX + hashes[codes[1:]]


def _deal_hashes(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """How often each word and pair is in a slice, by hash; ranges of hashes form the parts."""
    for batch in batches:
        for row in batch.to_pylist():
            codes = _unpack(row["codes"])
            words, word = _word_hashes(row["lang"], row["words"]), codes > 0
            hashes, counts = np.unique(
                np.append(words[codes[word]], _pair_hashes(words, codes)[word[:-1] & word[1:]]),
                return_counts=True)
            part, starts = np.unique((hashes >> 32) * np.uint64(parts) >> 32, return_index=True)
            ends = pa.array(np.append(starts, len(hashes)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype("i4")), pa.array([row["slice"]] * len(part), pa.int64()),
                 pa.ListArray.from_arrays(ends, hashes.astype("u4").view("i4")),
                 pa.ListArray.from_arrays(ends, counts.astype("i4"))],
                ["part", "slice", "hashes", "counts"])


def _frequent_hashes(part: pa.Table, min_count: int) -> pa.Table:
    """The hashes of a part that reach ``min_count`` over all slices, for each slice with them."""
    hashes, counts = (part[name].combine_chunks() for name in ("hashes", "counts"))
    found = pd.DataFrame({"hash": hashes.flatten(), "n": counts.flatten().cast("int64")})
    frequent = (found.groupby("hash")["n"].transform("sum") >= min_count).to_numpy()
    ends = np.append(0, np.cumsum(hashes.value_lengths()))
    kept = np.append(0, np.cumsum(frequent))[ends]
    return pa.table({"slice": part["slice"], "kept": pa.ListArray.from_arrays(
        pa.array(kept, pa.int32()), found["hash"].to_numpy()[frequent])})


def _among(hashes: np.ndarray, kept: list[int]) -> np.ndarray:
    return pd.Series(hashes.astype("u4").view("i4")).isin(np.array(kept, "i4")).to_numpy(copy=True)


def _count_phrases(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[pa.RecordBatch]:
    """Phrases of frequent pairs and single frequent words, with their counts in the slice."""
    for batch in batches:
        for row in batch.to_pylist():
            codes, words = _unpack(row["codes"]), np.array(["", *row["words"]], object)
            hashes = _word_hashes(row["lang"], row["words"])
            frequent = _among(hashes, row["kept"])
            frequent[0] = False  # breaks
            word = frequent[codes]
            goes_on = np.append(  # from this place to the next
                word[:-1] & word[1:] & _among(_pair_hashes(hashes, codes), row["kept"]), False)
            counts = np.bincount(codes, minlength=len(words))
            yield _phrase_rows(row["lang"], words[frequent], counts[frequent])
            phrases, texts, at = codes, words, np.flatnonzero(word)
            for length in range(2, most_words + 1):
                at = at[goes_on[at + length - 2]]
                if not len(at):
                    break
                longer, numbers, counts = np.unique(
                    phrases[at].astype("i8") << 32 | codes[at + length - 1],
                    return_inverse=True, return_counts=True)
                texts = texts[longer >> 32] + " " + words[longer & 0xFFFFFFFF]
                phrases = np.zeros(len(codes), "i8")
                phrases[at] = numbers
                yield _phrase_rows(row["lang"], texts, counts)


def _phrase_rows(lang: str, texts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(texts), pa.string()), pa.array(texts, pa.string()),
         pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def count_phrases(docs: DataFrame, min_count: int = 100, most_words: int = 5,
                  text_col: str = "text", lang_col: str = "lang",
                  slice_bytes: int = 1 << 24) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, f`` of every phrase with at least ``min_count`` occurrences, single words
    included, and ``lang, n``, the number of all words."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    slices = stored(texts.mapInArrow(
        partial(_number_words, slice_bytes=slice_bytes),
        "slice bigint, lang string, words array<string>, codes binary, n bigint"), "phrase-words")
    totals = slices.groupBy("lang").agg(F.sum("n").alias("n"))

    parts = 1 + (slices.agg(F.sum("n")).first()[0] or 0) // _PART_WORDS
    slices = slices.drop("n")
    frequent = (slices.mapInArrow(partial(_deal_hashes, parts=parts),
                                  "part int, slice bigint, hashes array<int>, counts array<int>")
                .groupBy("part").applyInArrow(lambda part: _frequent_hashes(part, min_count),
                                              "slice bigint, kept array<int>")
                .groupBy("slice").agg(F.flatten(F.collect_list("kept")).alias("kept")))
    counted = slices.join(frequent, "slice").mapInArrow(
        partial(_count_phrases, most_words=most_words), "lang string, phrase string, n bigint")
    return (stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
                   .filter(F.col("f") >= min_count), "phrase-counts"), totals)


def top_phrases(docs: DataFrame, min_count: int = 100, most_words: int = 5, per_lang: int = 2000,
                covered_percent: int = 100, **columns) -> DataFrame:
    """The best collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends; phrases are 2 to
    ``most_words`` words in a row within a piece.  ``a`` counts the phrase, ``n`` all words of the
    language.  Cut in two anywhere, the parts occur ``l`` and ``r`` times; the score
    ``floor(1000 * a * n / (l * r))`` is that of the weakest cut, the first of equals.  A phrase
    inside a longer one that occurs at least ``covered_percent`` % as often is left out.

    Ties go to the more frequent phrase, then to the smaller one by its bytes.  A null language
    is ``und``, null and empty texts have no words, repeated rows count each, and other columns
    are ignored.  An empty table gives no rows.
    """
    counts, totals = count_phrases(docs, min_count, most_words, **columns)
    length = F.size(F.split("phrase", " "))
    phrases = counts.withColumn("words", length).filter("words > 1")
    # Prefix order brings a cut to the count of its first part, suffix order to that of its rest.
    by_prefix = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    by_suffix = counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", F.col("f").alias("a"), "cut",
                    F.expr("substring_index(phrase, ' ', cut)").alias("head"),
                    F.expr("substring_index(phrase, ' ', cut - words)").alias("tail")))
    exact = "cast({} as decimal(19, 0))".format
    score = F.expr(f"({exact('a')} * {exact('n')} * 1000BD) div ({exact('l')} * {exact('r')})")
    weakest = (cuts.join(by_prefix.hint("merge"), ["lang", "head"])
               .join(by_suffix.hint("merge"), ["lang", "tail"])
               .join(totals, "lang").withColumn("score", score)
               .groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")))
    around = (phrases.filter("words > 2")
              .select("lang", F.col("f").alias("longer"), F.explode(F.array(
                  F.expr("substring_index(phrase, ' ', words - 1)"),
                  F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    return (weakest.join(around.hint("merge"), ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= per_lang)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "at.l", "at.r", "n", "at.score"))
