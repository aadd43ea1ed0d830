"""Text classifier over learned embeddings of hashed words and character n-grams.

Every word, every pair of neighbouring words and every character n-gram of a word hashes to
a bucket with a learned vector.  A document is the average of its vectors; a softmax layer
turns that into class probabilities.  Both layers are trained together by stochastic
gradient descent on a bounded sample of labelled rows.

Because the output is linear in the average, a trained model is kept as one number per
bucket and class, and scoring a document adds up the numbers of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
_PAIR = 0x9E3779B1  # odd multiplier that mixes the hashes of neighbouring words
_SAME = 0  # bucket of a pair of equal words
_WORDS_KEPT = 500_000
_WORDS_AT_ONCE = 10_000


def _bucket(part: str) -> int:
    return crc32(part.encode("utf-8", "replace")) % BUCKETS


_ngram_bucket = lru_cache(maxsize=BUCKETS)(_bucket)  # words are many, but share their n-grams


def _part_buckets(word: str, ngram: int) -> list[int]:
    """Buckets of a word and of its character n-grams, with marks at its ends."""
    marked = f"<{word}>"
    return [_bucket(marked), *[_ngram_bucket(marked[i:i + ngram])
                               for i in range(len(marked) - ngram + 1)]]


@lru_cache(maxsize=_WORDS_KEPT)
def _word_buckets(word: str, ngram: int) -> np.ndarray:
    return np.array(_part_buckets(word, ngram), np.int32)


def _pair_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words, from the words' own buckets; equal words share one."""
    mixed = ((words[:-1] * _PAIR + words[1:]) >> 7) % BUCKETS
    return np.where(words[:-1] == words[1:], _SAME, mixed)


def _document_buckets(text: str | None, ngram: int) -> np.ndarray:
    parts = [_word_buckets(word, ngram) for word in (text or "").split()]
    if not parts:
        return np.empty(0, np.int64)
    words = np.array([p[0] for p in parts], np.int64)
    return np.concatenate([np.concatenate(parts), _pair_buckets(words)]).astype(np.int64)


def fit(texts: list[str | None], labels: np.ndarray, classes: int, ngram: int = 3,
        size: int = 8, epochs: int = 4, rate: float = 1.0, seed: int = 0) -> np.ndarray:
    """Train on texts and integer labels; returns the (buckets, classes) score table."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size))
    output = np.zeros((size, classes))
    documents = [np.unique(_document_buckets(t, ngram), return_counts=True) for t in texts]
    steps = epochs * len(documents)
    order = np.concatenate([rng.permutation(len(documents)) for _ in range(epochs)])
    for step, row in enumerate(order):
        buckets, counts = documents[row]
        if not len(buckets):
            continue
        share = counts / counts.sum()
        mean = share @ vectors[buckets]
        scores = mean @ output
        chances = np.exp(scores - scores.max())
        error = chances / chances.sum()
        error[labels[row]] -= 1
        pace = rate * (1 - step / steps)
        change = output @ error
        output -= pace * np.outer(mean, error)
        # A bucket's true gradient is scaled by its tiny share of the document; a whole step
        # spread over the document by square root keeps rare and frequent buckets learning.
        vectors[buckets] -= pace * np.outer(np.sqrt(share), change)
    return (vectors @ output).astype(np.float32)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "label", classes: int = 2, max_rows: int = 4000,
          ngram: int = 3) -> np.ndarray:
    """Fit on about ``max_rows`` labelled rows, chosen by a hash of their id.

    The sample is trained on in one task; the driver receives the score table (0.5 MB for two
    classes).  Rows with a null label are left out.  Without any row every score is even.
    """
    rows = (labelled.filter(F.col(label_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                    F.col(label_col).cast("int").alias("label")))
    total = rows.count()
    if not total:
        return np.zeros((BUCKETS, classes), np.float32)
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1, max_rows / total))

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(frames).sort_values("id")
        table = fit(list(sample["text"]), sample["label"].to_numpy(), classes, ngram)
        yield pd.DataFrame({"weights": [table.tobytes()]})

    model = rows.filter(drawn).coalesce(1).mapInPandas(learn, "weights binary").first()
    return np.frombuffer(model.weights, np.float32).reshape(BUCKETS, classes)


class _Scorer:
    """Adds up a model's numbers per document, remembering words it has seen."""

    def __init__(self, model: np.ndarray, ngram: int):
        self.model, self.ngram = model.astype(np.float64), ngram
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.rows = np.empty((0, 2 + self.model.shape[1]))

    def _word_rows(self, words: list[str]) -> np.ndarray:
        """Per word: its own bucket, its number of buckets, and their numbers in the model added up."""
        parts = [_part_buckets(word, self.ngram) for word in words]
        sizes = np.array([len(p) for p in parts])
        buckets = np.fromiter(chain.from_iterable(parts), np.int32, sizes.sum())
        word = np.repeat(np.arange(len(words)), sizes)
        sums = [np.bincount(word, numbers[buckets]) for numbers in self.model.T]
        return np.column_stack([buckets[np.cumsum(sizes) - sizes], sizes, *sums])

    def chances(self, texts: pd.Series) -> np.ndarray:
        if len(self.rows) > _WORDS_KEPT:
            self._forget()
        places, place = self.places, self.places.setdefault
        documents = [np.array([place(w, len(places)) for w in (t or "").split()], np.int32)
                     for t in texts]
        new = list(islice(places, len(self.rows), None))
        self.rows = np.concatenate([self.rows, *(
            self._word_rows(new[i:i + _WORDS_AT_ONCE]) for i in range(0, len(new), _WORDS_AT_ONCE))])
        scores = np.zeros((len(documents), self.model.shape[1]))
        for row, found in enumerate(documents):
            if len(found):
                words = self.rows[found]
                pairs = _pair_buckets(words[:, 0].astype(np.int64))
                total = words[:, 2:].sum(axis=0) + self.model[pairs].sum(axis=0)
                scores[row] = total / (words[:, 1].sum() + len(pairs))
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)


def chance_of(model: np.ndarray, text: Column, label: int = 1, ngram: int = 3) -> Column:
    """Probability (0 to 1) that a text has ``label``.

    Null, empty and blank texts have no evidence and get even chances for every class.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(model, ngram)
        for texts in batches:
            yield pd.Series(scorer.chances(texts)[:, label])

    return score(text)
