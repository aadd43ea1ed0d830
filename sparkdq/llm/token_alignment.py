"""Aligning the tokens of two tokenizers that read the same bytes.

Both tokenizations of a text are lists of ascending byte offsets at which tokens end.  Merging
the two lists gives everything: between two neighbouring ends lies the overlap of exactly one
token of each side (a *link*), and ends that both lists share cut the text into groups.

The merge follows the merge-path scheme: a binary search on each diagonal of the merge finds
where a given number of steps leads, so that the merge falls into pieces of equal work that do
not depend on each other.  A whole slice of the corpus is one such merge, whatever the lengths
of its texts; groups that run over the edge of a piece are put together afterwards.

No token of either side goes on over the space in front of a word.  Words are therefore aligned
by themselves, once for all their places in a slice, and texts put together from their words.

How common a link is, is known only after all documents are read.  Slices therefore keep, for
each distinct pair of token ids, the documents holding it.  Pairs are counted over the corpus,
and the counts are joined back to the slices.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from sparkdq.llm.sentence_pieces import SPACE, PieceEncoder, slices
from sparkdq.sources.storage import stored

_WORD_START = re.compile(rf"(?<=[^\s{SPACE}]) ")  # the space belongs to the word behind it
# A word that ends like this, as only the last one of a text can, joins the space behind it.
_OPEN_ENDS = {"", SPACE, *(c for c in map(chr, range(0x3001)) if c.isspace())}


def _edges(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype="i8"))


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every run, one run behind the other."""
    edges = _edges(sizes)
    return np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1])


class WordTokens:
    """Tokens of words with the space before them, by a function that encodes texts."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes], together: int = 500):
        self.encode, self.together = encode, together
        self.sizes = np.array([len(token) for token in tokens], "i8")
        self.starts, self.bytes = _edges(self.sizes)[:-1], np.frombuffer(b"".join(tokens), "u1")

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, how many each has, and whether they spell it byte for byte.

        Many words are encoded as one text, and the sizes of the tokens tell where each ends.
        """
        source, ids, counts = (" " + " ".join(words)).encode(), [], []
        lengths = 1 + np.array([len(word.encode()) for word in words], "i8")
        open_ends = [k for k, word in enumerate(words, 1) if word[-1:] in _OPEN_ENDS]
        cuts = sorted({0, len(words), *range(0, len(words), self.together), *open_ends})
        for start, end in zip(cuts, cuts[1:]):
            found = np.array(self.encode(" " + " ".join(words[start:end])), "i4")
            token_ends, word_ends = _edges(self.sizes[found]), _edges(lengths[start:end])
            upto = np.searchsorted(token_ends, word_ends, "right") - 1
            if np.array_equal(token_ends[upto], word_ends):
                upto[0] = 0
                ids.append(found)
                counts.append(np.diff(upto))
            else:  # a token that does not keep the bytes
                each = [np.array(self.encode(" " + word), "i4") for word in words[start:end]]
                ids += each
                counts.append(np.array([len(e) for e in each]))
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        made = self.bytes[_runs(self.starts[ids], self.sizes[ids])].tobytes()
        ends = _edges(self.sizes[ids])[_edges(counts)]
        spelled = np.diff(ends) == lengths
        if not spelled.all() or made != source:
            spelled = np.array([made[s:e] == b" " + word.encode() for word, s, e in
                                zip(words, ends.tolist(), ends[1:].tolist())])
        return ids, counts, spelled


class _Numbers(dict):
    """Numbers words from 0 in order of appearance."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def byte_level_encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """Ids of a text by the tokenizer of a JSON file; special tokens are ordinary text."""
    loaded = Tokenizer.from_str(tokenizer)
    loaded.encode_special_tokens = True
    return lambda text: loaded.encode_batch_fast([text], add_special_tokens=False)[0].ids


def byte_level_tokens(tokenizer: str) -> list[bytes]:
    """The bytes of every id.  Byte-level vocabularies write each byte as a visible character:
    itself where it is visible in Latin-1, else the next one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=False)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(byte_of[c] for c in token if c in byte_of)
    return tokens


def piece_tokens(model: bytes) -> list[bytes]:
    """The bytes of every SentencePiece id, with spaces as spaces."""
    return [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else
            p.piece.replace(SPACE, " ").encode()
            for p in sentencepiece_model_pb2.ModelProto.FromString(model).pieces]


def merge_path(a: np.ndarray, b: np.ndarray, steps: int) -> list[tuple[int, int]]:
    """Cuts ``(i, j)`` through the merge of two ascending lists, every ``steps`` elements.

    The elements before a cut are the first ``i`` of ``a`` and the first ``j`` of ``b``.  Equal
    elements stay on the same side.
    """
    diagonal = np.arange(steps, len(a) + len(b), steps)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonal - middle - 1, 0)]
        low = np.where(open_ & first, middle + 1, low)
        high = np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    inside = (i > 0) & (j < len(b))
    j = j + (inside & (a[np.maximum(i - 1, 0)] == b[np.minimum(j, len(b) - 1)]))
    return [(0, 0), *zip(i.tolist(), j.tolist()), (len(a), len(b))]


def overlaps(a: np.ndarray, b: np.ndarray,
             steps: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of two lists of token ends with the same last end.

    Returns the number of the left token, that of the right token, and whether both end there.
    """
    cuts, parts = merge_path(a, b, steps), []
    for (i, j), (next_i, next_j) in zip(cuts, cuts[1:]):
        ends = np.sort(np.concatenate([a[i:next_i], b[j:next_j]]), kind="stable")  # two runs
        ends = ends[np.append(ends[1:] != ends[:-1], True)[:len(ends)]]
        left = i + np.searchsorted(a[i:next_i], ends)
        right = j + np.searchsorted(b[j:next_j], ends)
        parts.append((left, right, (a[left] == ends) & (b[right] == ends)))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _group_texts(ids: list[np.ndarray], groups: list[np.ndarray],
                 first: list[np.ndarray], names: list[list[bytes]]) -> list[bytes]:
    """``a1,a2|b1;a3|b2,b3;`` for every word.

    ``groups`` holds each token's group, ``first`` where the tokens of each word begin.
    """
    n_names = len(names[0]) // 2
    last = [np.append(g[1:] != g[:-1], True) for g in groups]
    before_b = np.searchsorted(groups[0], groups[1], "right")  # left tokens up to the group
    before_a = np.searchsorted(groups[1], groups[0], "left")
    written = np.empty(len(ids[0]) + len(ids[1]), "i8")
    written[np.arange(len(ids[0])) + before_a] = ids[0] + n_names * last[0]
    written[np.arange(len(ids[1])) + before_b] = len(names[0]) + ids[1] + len(names[1]) // 2 * last[1]
    every = names[0] + names[1]
    texts, edges = [every[k] for k in written.tolist()], (first[0] + first[1]).tolist()
    return [b"".join(texts[s:e]) for s, e in zip(edges, edges[1:])]


def _pairs_of(pair: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs with their number of documents; then, pair by pair, each of these
    documents and how often it holds the pair.  ``doc`` ascends."""
    order = np.argsort(pair, kind="stable")
    pair, doc = pair[order], doc[order]
    new_pair = np.append(True, pair[1:] != pair[:-1])[:len(pair)]
    new_doc = new_pair | np.append(True, doc[1:] != doc[:-1])[:len(pair)]
    starts = np.flatnonzero(new_doc)
    entry_pair = (np.cumsum(new_pair) - 1)[starts]
    return (pair[new_pair], np.bincount(entry_pair, minlength=new_pair.sum()), doc[starts],
            np.diff(starts, append=len(pair)))


def _pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<i4").tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, count * 4, "zstd"), "<i4")


def _align_words(words: list[str], sides: tuple[WordTokens, WordTokens], names: list[list[bytes]]
                 ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, list[bytes]]:
    """Which words both sides spell; by word the numbers of tokens of each side, groups and links;
    the id pairs of all links, word by word; and the groups of each word as text."""
    found = [side.of(words) for side in sides]
    spelled = found[0][2] & found[1][2]
    ids = [i[np.repeat(spelled, n)] for i, n, _ in found]
    counts = [n * spelled for _, n, _ in found]
    if not spelled.any():
        nothing = np.zeros(len(words), "i8")
        return spelled, [nothing] * 4, nothing[:0], [b""] * len(words)
    ends = [np.cumsum(side.sizes[i]) for side, i in zip(sides, ids)]
    left, right, shared = overlaps(*ends)
    word = np.repeat(np.arange(len(words)), counts[0])[left]
    group_ends = ends[0][left[shared]]
    written = _group_texts(ids, [np.searchsorted(group_ends, e) for e in ends],
                           [_edges(n) for n in counts], names)
    return (spelled, [*counts, *(np.bincount(w, minlength=len(words)) for w in (word[shared], word))],
            ids[0][left].astype("i8") << 32 | ids[1][right], written)


def _align(batches: Iterator[pa.RecordBatch], tokenizer: str, model: bytes, id_type: pa.DataType,
           slice_chars: int) -> Iterator[pa.RecordBatch]:
    """Slices of documents with their alignment; links as documents by distinct pair."""
    tokens, pieces = (byte_level_tokens(tokenizer), piece_tokens(model)), PieceEncoder(model)
    by_word = pieces.by_word  # else a text is one word
    sides = (WordTokens(byte_level_encoder(tokenizer), tokens[0], 500 if by_word else 1),
             WordTokens(lambda text: pieces.encode([text if by_word else text[1:]])[0], tokens[1],
                        500 if by_word else 1))
    names = [[b"%d%s" % (k, mark) for mark in marks for k in range(len(side))]
             for side, marks in zip(tokens, ((b",", b"|"), (b",", b";")))]
    number = TaskContext.get().partitionId() << 32
    for docs, texts in _gather(batches, slice_chars):
        known = _Numbers()
        parts = [[] if text == "" else _WORD_START.split(text) if by_word else [text] for text in texts]
        sizes = np.array([len(part) for part in parts])
        words = np.fromiter(map(known.__getitem__, chain.from_iterable(parts)), "i4", sizes.sum())
        n_a = n_b = groups = links = np.zeros(len(texts), "i8")
        pairs = n_docs = held = times = np.zeros(0, "i8")
        digests = [""] * len(texts)
        if known:
            spelled, per_word, word_pairs, written = _align_words(list(known), sides, names)
            doc = np.repeat(np.arange(len(texts)), sizes)
            plain = np.bincount(doc[~spelled[words]], minlength=len(texts)) == 0
            words, doc, sizes = words[plain[doc]], doc[plain[doc]], sizes * plain
            ends = _edges(sizes)
            n_a, n_b, groups, links = (np.diff(_edges(c[words])[ends]) for c in per_word)
            n_links = per_word[3]
            at = _runs(_edges(n_links)[:-1][words], n_links[words])
            pairs, n_docs, held, times = _pairs_of(word_pairs[at], np.repeat(doc, n_links[words]))
            order, ends = words.tolist(), ends.tolist()
            digests = [hashlib.sha256(b"".join(map(written.__getitem__, order[s:e]))[:-1]).hexdigest()
                       if e > s else "" for s, e in zip(ends, ends[1:])]
        number += 1
        rows = pa.array(np.array([0, len(texts)], "i4"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays(rows, pa.array(docs, id_type)),
             *[pa.ListArray.from_arrays(rows, pa.array(column, kind)) for column, kind in (
                 (n_a, pa.int64()), (n_b, pa.int64()), (groups, pa.int64()),
                 (links, pa.int64()), (digests, pa.string()))],
             *[pa.ListArray.from_arrays(pa.array(np.array([0, len(pairs)], "i4")), pa.array(c, kind))
               for c, kind in ((pairs, pa.int64()), (n_docs, pa.int32()))],
             pa.array([_pack(held)]), pa.array([_pack(times)])],
            ["slice", "docs", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs",
             "n_docs", "held", "times"])


def _gather(batches: Iterator[pa.RecordBatch], most_chars: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of about ``most_chars`` together, over the edges of batches."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for start, part in slices(batch.column(1), most_chars):
            ids += batch.column(0).slice(start, len(part)).to_pylist()
            texts += part
            size += sum(map(len, part)) + len(part)
            if size > most_chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if texts:
        yield ids, texts


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each slice with the sums over their links."""
    for batch in batches:
        for row in range(batch.num_rows):
            value = {name: batch.column(k)[row] for k, name in enumerate(batch.schema.names)}
            count = np.zeros(len(value["n_docs"]), "i8")
            best = np.zeros(len(count), "i8")
            if len(count):
                place = value["places"].values.to_numpy()
                count[place] = value["counts"].values.to_numpy()
                best[place] = value["bests"].values.to_numpy()
            n_docs = value["n_docs"].values.to_numpy() if len(count) else np.zeros(0, "i4")
            held, times = (_unpack(value[c].as_py(), int(n_docs.sum())) for c in ("held", "times"))
            sums = []
            for weights in (best, count):
                sums.append(np.zeros(len(value["docs"]), "i8"))
                np.add.at(sums[-1], held, np.repeat(weights, n_docs) * times)
            yield pa.RecordBatch.from_arrays(
                [value[c].values for c in ("docs", "n_a", "n_b", "n_groups", "n_links")]
                + [pa.array(s) for s in sums] + [value["groups_sha256"].values],
                ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text", slice_chars: int = 1 << 22) -> tuple[DataFrame, DataFrame]:
    """Align every text as a byte-level tokenizer (A) and a SentencePiece model (B) read it.

    ``tokenizer`` is the content of a tokenizer's JSON file.  A reads the text behind a space,
    as B adds one.  Returns two tables:

    * one row per document: ``id_col, n_a, n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
      (links to the partner that the A token has in most documents, ties included),
      ``count_sum`` (documents with the same link, summed over the links) and ``groups_sha256``,
      the digest of the groups as ``a1,a2|b1;a3|b2,b3``;
    * one row per linked pair of ids: ``a, b``, ``count`` (documents that hold it), ``best``.

    Texts that are null or empty, or that one of the tokenizers does not keep byte for byte,
    have zeros and an empty digest.  Repeated rows count as documents of their own, other
    columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    aligned = stored(rows.mapInArrow(
        partial(_align, tokenizer=tokenizer, model=model, id_type=arrow_id, slice_chars=slice_chars),
        f"slice bigint, docs array<{id_type}>, n_a array<bigint>, n_b array<bigint>, "
        "n_groups array<bigint>, n_links array<bigint>, groups_sha256 array<string>, "
        "pairs array<bigint>, n_docs array<int>, held binary, times binary"), "aligned-slices")
    found = aligned.select("slice", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("place", "p"))
    counts = stored(found.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("count")),
                    "aligned-pairs")
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = stored(counts.withColumn("best", F.col("count") == F.max("count").over(same_a)),
                    "aligned-best")
    back = (found.select("slice", "place", F.col("p.pairs").alias("pair")).join(counts, "pair")
            .groupBy("slice").agg(F.collect_list(F.struct(
                "place", "count", F.col("best").cast("int").alias("best"))).alias("c"))
            .select("slice", F.col("c.place").alias("places"), F.col("c.count").alias("counts"),
                    F.col("c.best").alias("bests")))
    scored = aligned.drop("pairs").join(back, "slice", "left").mapInArrow(
        _score, f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "n_best bigint, count_sum bigint, groups_sha256 string")
    pairs = counts.select(F.shiftright("pair", 32).cast("int").alias("a"),
                          F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b"),
                          "count", "best")
    return scored.withColumnRenamed("id", id_col), pairs
