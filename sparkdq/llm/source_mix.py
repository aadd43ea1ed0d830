"""Mixing sources to target weights with a Pfair schedule.

Every source is cut into blocks of equal text volume.  A source with weight w must have
received between ``t*w - 1`` and ``t*w + 1`` blocks after any t slots: its k-th block is
released at slot ``floor(k/w)`` and due by ``ceil((k+1)/w)``.  Giving each slot to the
released block with the earliest deadline meets all of them.

Windows follow from the weights themselves, as exact fractions, over the whole run.  Blocks are
far fewer than documents, and the schedule needs to know one block of each source at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import islice
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkdq.sources.storage import stored

_NO_SOURCE = "\0"
_ROWS = 100_000  # schedule rows handed over together


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[tuple[str, int, int]]:
    """(source, block number, slot) of all blocks, by slot; earliest deadline first.

    Sources without weight follow after all others.
    """
    if any(w < 0 for w in weights.values()):
        raise ValueError("weights must not be negative")
    exact = {s: Fraction(w) for s, w in weights.items() if w > 0}
    scale = lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * scale) for s, w in exact.items()}
    total, slot = sum(parts.values()), 0

    def window(source: str, k: int) -> tuple[int, int]:
        """First slot of the block, and the slot before which it is due."""
        return k * total // parts[source], -(-(k + 1) * total // parts[source])

    waiting = [(*window(s, 0), s, 0) for s in parts if blocks[s]]
    heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            heappush(ready, heappop(waiting)[1:])
        _, source, k = heappop(ready)
        yield source, k, slot
        slot += 1
        if k + 1 < blocks[source]:
            heappush(waiting, (*window(source, k + 1), source, k + 1))
    for source in sorted(weights.keys() - parts.keys()):
        for k in range(blocks[source]):
            yield source, k, slot
            slot += 1


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: dict[str | None, float] | None = None,
                damping: float = 0.7, block_bytes: int = 1 << 16,
                bucket_bytes: int = 1 << 26) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_start``: sorted by both, it is the mix.

    Every row appears exactly once.  While all sources last, the slots up to any point hold
    each source's weight to within one block; a source that runs out leaves its later slots
    empty.  Without ``weights`` a source weighs its bytes to the power ``damping``, which
    lifts small sources.  Sources missing from ``weights`` get the smallest weight given, or
    equal ones when none is given.

    Inside a source, documents follow a hash of their id.  Their running volume is summed
    over hash buckets of about ``bucket_bytes`` first, so that a source holding much of the
    corpus is shared out.  A null source is a source of its own; null and empty texts take one
    byte; rows that repeat an id are neighbours.  An empty table gives no rows.  Existing
    columns named ``mix_slot`` or ``mix_start`` are replaced.
    """
    docs = docs.drop("mix_slot", "mix_start")
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(_NO_SOURCE))
    place = F.xxhash64(F.col(id_col))
    size = F.greatest(F.coalesce(F.octet_length(F.col(text_col)), F.lit(1)), F.lit(1)).cast("long")
    sizes = stored(docs.select(source.alias("source"), place.alias("place"), size.alias("size")),
                   "mix-sizes")
    volumes = {r.source: r.volume for r in
               sizes.groupBy("source").agg(F.sum("size").alias("volume")).collect()}
    wanted = _wanted(volumes, weights, damping)
    blocks = {s: -(-volume // block_bytes) for s, volume in volumes.items()}

    def slots(_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = schedule(wanted, blocks)
        while part := list(islice(rows, _ROWS)):
            yield pd.DataFrame(part, columns=["_source", "_block", "_slot"])

    scheduled = stored(docs.sparkSession.range(0, 1, 1, 1).mapInPandas(
        slots, "_source string, _block long, _slot long"), "mix-schedule")

    buckets = sum(volumes.values()) // bucket_bytes + 1
    bucket = F.pmod(F.shiftright("place", 20), F.lit(buckets))
    earlier = Window.partitionBy("source").orderBy("bucket")
    starts = stored(
        sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("bytes"))
        .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                (F.sum("bytes").over(earlier) - F.col("bytes")).alias("_before"), "bytes"), "mix-buckets")
    # Each bucket carries the slots of the blocks that begin or go on in it.
    first = F.floor(F.col("_before") / block_bytes)
    last = F.floor((F.col("_before") + F.col("bytes") - 1) / block_bytes)
    before = stored(
        starts.withColumn("_block", F.explode(F.sequence(first, last)))
        .join(scheduled, ["_source", "_block"])
        .groupBy("_source", "_bucket", "_before")
        .agg(F.sort_array(F.collect_list("_slot")).alias("_slots")), "mix-slots")

    inside = Window.partitionBy("_source", "_bucket").orderBy("_place", "_size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    start = F.sum("_size").over(inside) - F.col("_size")
    placed = (docs.select(F.struct("*").alias("row"), source.alias("_source"), place.alias("_place"),
                          size.alias("_size"))
              .withColumn("_bucket", F.pmod(F.shiftright("_place", 20), F.lit(buckets)))
              .withColumn("_start", start)
              .join(before, ["_source", "_bucket"])
              .withColumn("mix_start", F.col("_start") + F.col("_before"))
              .withColumn("_block", F.floor(F.col("mix_start") / block_bytes)))
    at = F.col("_block") - F.floor(F.col("_before") / block_bytes)
    return (placed.withColumn("mix_slot", F.get("_slots", at.cast("int")))
            .select("row.*", "mix_slot", "mix_start"))


def _wanted(volumes: dict[str, int], weights: dict[str | None, float] | None,
            damping: float) -> dict[str, float]:
    if weights is None:
        return {source: volume ** damping for source, volume in volumes.items()}
    given = {_NO_SOURCE if s is None else str(s): w for s, w in weights.items()}
    return {source: given.get(source, min(given.values(), default=1.0)) for source in volumes}


def in_mixed_order(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with its own columns, sorted so that reading its files in order gives the mix."""
    mixed = mix_sources(docs, **settings)
    return mixed.orderBy("mix_slot", "mix_start").select(docs.columns)
