"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language in order of frequency.  A
document's own list is compared with every profile by the out-of-place distance: the sum
over its n-grams of how far their rank is from the rank in the profile, with a fixed
penalty for those the profile lacks.  The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdq.sources.storage import stored

UNKNOWN = "und"
_BITS = 21  # a Unicode code point
_COUNTED = 500  # documents whose n-grams are counted together
_CHUNK = 1 << 20  # letters counted at a time, which bounds memory for very long texts


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str | None, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to ``longest`` letters and their counts.

    Letters are lower-cased and every run of other characters becomes one space; an n-gram
    packs its code points into one integer.  A text without a letter has none.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.where(letter, points, 32).astype(np.int64)
    points = points[letter | np.append(True, letter[:-1])]
    points = np.concatenate(([32], points, [32]))
    found = []
    for start in range(0, len(points), _CHUNK):
        part = points[start:start + _CHUNK + longest - 1]
        key, keys = part, [part[:_CHUNK][part[:_CHUNK] != 32]]
        for n in range(1, longest):
            key = (key[:-1] << _BITS) | part[n:]
            keys.append(key[:_CHUNK])
        found.append(np.unique(np.concatenate(keys), return_counts=True))
    if len(found) == 1:
        return found[0]
    keys, places = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(places, np.concatenate([c for _, c in found])).astype(np.int64)


def _ranked(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by n-gram."""
    if len(keys) > size:
        least = np.partition(counts, -size)[-size]
        keys, counts = keys[counts >= least], counts[counts >= least]
    return keys[np.lexsort((keys, -counts))][:size]


def learn_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", size: int = 300,
                   docs_per_language: int = 5000) -> dict[str, np.ndarray]:
    """N-gram profile of every language that labels a text with letters.

    Counts come from about ``docs_per_language`` documents of each language, chosen by a hash
    of their id; a language with fewer uses all of them.  Counting runs on the executors; the
    driver receives ``size`` numbers a language.
    """
    labelled = (docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
                .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                        F.col(text_col).alias("text")))
    # A stored table has a known size, so that a list of languages is broadcast.
    totals = stored(labelled.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("n")
    sample = (labelled.join(totals, "lang")
              .filter(draw < 1_000_000 * docs_per_language).select("lang", "text"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), _COUNTED):
                for lang, texts in frame[start:start + _COUNTED].groupby("lang")["text"]:
                    keys, counts = zip(*map(ngrams, texts))
                    keys, places = np.unique(np.concatenate(keys), return_inverse=True)
                    yield pd.DataFrame({"lang": lang, "ngram": keys,
                                        "n": np.bincount(places, np.concatenate(counts),
                                                         len(keys)).astype(np.int64)})

    counts = (sample.mapInPandas(count, "lang string, ngram bigint, n bigint")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    rows = (counts.withColumn("place", F.row_number().over(order))
            .filter(F.col("place") <= size).orderBy("lang", "place").toPandas())
    return {lang: part["ngram"].to_numpy() for lang, part in rows.groupby("lang")}


def language_of(profiles: dict[str, np.ndarray], text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    The score is how much nearer the best profile is than the second best, as a part of the
    latter's distance; with a single profile it compares with the greatest possible distance.
    Equal distances go to the language first in alphabetical order.  Null texts and texts
    without a letter are ``und`` with score 0, as is everything when there is no profile.
    """
    languages = sorted(profiles)
    size = max(map(len, profiles.values()), default=0)
    tables = [(np.sort(profiles[x]), np.argsort(profiles[x])) for x in languages]

    def predict(text: str | None) -> tuple[str, float]:
        own = _ranked(*ngrams(text), size) if languages else ()
        if not len(own):
            return UNKNOWN, 0.0
        places, far = np.arange(len(own)), []
        for keys, ranks in tables:
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            far.append(int(np.where(keys[at] == own, np.abs(ranks[at] - places), size).sum()))
        best = int(np.argmin(far))
        second = min(far[:best] + far[best + 1:], default=size * len(own))
        return languages[best], 1 - far[best] / second if second else 0.0

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(predict, texts), columns=["lang_pred", "score"])

    return judge(text)


def hash_fold(id_col: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
