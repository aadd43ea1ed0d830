"""Filling missing sentiment labels with a word model learned from the labelled texts.

The model is multinomial naive Bayes over words and pairs of neighbouring words.  Features are
hashed into a fixed number of slots, so the model keeps its size however large the corpus is.
Spark finds the words; tasks hash them and add up counts or weights for many texts at a time,
so a text's features are never rows of their own and only slot counts are shuffled.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

LABELS = ("negative", "neutral", "positive")
SLOTS = 1 << 15


def usable_label(label: str | Column) -> Column:
    """The label without surrounding spaces, in lower case; NULL unless it is a known one."""
    text = F.lower(F.trim(label))
    return F.when(text.isin(*LABELS), text)


def words(text: Column) -> Column:
    """The words of a text in lower case, with a space between them."""
    return F.array_join(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}']+)"), 1), " ")


def features(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the distinct words and pairs of neighbouring words of each text, and the number
    of the text that each slot belongs to.  Every text has the slot ``SLOTS`` first."""
    slots, sizes = array("i"), array("i")
    for text in texts:
        found = (text or "").split()
        distinct = dict.fromkeys([*found, *map(" ".join, pairwise(found))])
        slots.append(SLOTS)
        slots.extend([xxh64_intdigest(feature, 42) % SLOTS for feature in distinct])
        sizes.append(len(distinct) + 1)
    return np.array(slots), np.repeat(np.arange(len(sizes)), sizes)


def _count_slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of each label have each slot, over all rows of a task."""
    seen = np.zeros(len(LABELS) * (SLOTS + 1), np.int64)
    for frame in frames:
        slots, texts = features(frame["words"])
        seen += np.bincount(frame["label"].to_numpy()[texts] * (SLOTS + 1) + slots,
                            minlength=len(seen))
    used = np.flatnonzero(seen)
    yield pd.DataFrame({"label": used // (SLOTS + 1), "slot": used % (SLOTS + 1), "n": seen[used]})


def learn(texts: DataFrame, text_col: str, label_col: str) -> dict[str, list[float]]:
    """Log-probability of every slot for each label, from rows with a label; the last entry of
    each list is the label's own.  Labels that no row has are left out."""
    labelled = texts.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    number = F.array_position(F.array(*map(F.lit, LABELS)), F.col(label_col)) - 1
    counts = (labelled.select(number.alias("label"), words(F.col(text_col)).alias("words"))
              .mapInPandas(_count_slots, "label long, slot long, n long")
              .groupBy("label", "slot").agg(F.sum("n").alias("n")))
    seen = {label: [0] * (SLOTS + 1) for label in LABELS}
    for row in counts.collect():  # at most SLOTS + 1 rows a label
        seen[LABELS[row.label]][row.slot] = row.n
    texts_seen = sum(n[SLOTS] for n in seen.values())
    model = {}
    for label, (*slots, labelled_so) in seen.items():
        if labelled_so:
            total = sum(slots) + 0.5 * SLOTS
            model[label] = [*(math.log((n + 0.5) / total) for n in slots),
                            math.log(labelled_so / texts_seen)]
    return model


def predict(text: Column, model: dict[str, list[float]]) -> Column:
    """The likeliest label of a text (ties: the first by name); NULL for blank texts, or when
    nothing was learned."""
    known = sorted(model)
    if not known:
        return F.lit(None).cast("string")
    names = np.array(known, object)
    table = np.array([model[label] for label in known]).round(6)

    @F.pandas_udf("string")
    def likeliest(column: pd.Series) -> pd.Series:
        slots, texts = features(column)
        scores = [np.bincount(texts, weights[slots], len(column)) for weights in table]
        return pd.Series(names[np.argmax(scores, axis=0)])

    return F.when(text.rlike(r"(?U)\S"), likeliest(words(text)))


def fill_sentiment(reviews: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """``reviews`` with a usable ``label_col`` wherever there is text, and ``is_predicted``."""
    label = usable_label(label_col)
    model = learn(reviews.withColumn(label_col, label), text_col, label_col)
    return (reviews.withColumn("is_predicted", label.isNull())
            .withColumn(label_col, F.coalesce(
                label, predict(F.when(label.isNull(), F.col(text_col)), model))))
