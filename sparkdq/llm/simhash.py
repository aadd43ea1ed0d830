"""Near-duplicates by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most
``max_bits``.  The bits are cut into blocks.  With two more blocks than bits that may
differ, at least two blocks of any linked pair are equal, so fingerprints are dealt out by
every choice of two equal blocks, and each such shard holds a small BK-tree: children are
keyed by their Hamming distance to the parent, and a search follows only the edges whose
key lies within the radius.  The trees together hold every fingerprint of the corpus, so
they are built where the shuffle puts their shard instead of being broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdq.operators.components import connected_components
from sparkdq.llm.exact_dedup import drop_rows, text_digest
from sparkdq.sources.storage import stored

SEED = 42
_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# Word separators: space and the ASCII controls from tab to carriage return.
_SPACES = {c: " " for c in range(0x09, 0x0E)}


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, repeats included, as an unsigned integer.

    A-Z are lower-cased.  A text with fewer words than a shingle counts as one shingle; one
    without words has the fingerprint zero.  A bit is set when more than half of the
    shingle hashes have it.
    """
    words = [w for w in (text or "").translate(_SPACES | _UPPER_TO_LOWER).split(" ") if w]
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED)
                       for s in map(" ".join, zip(*columns))], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id_col, bits``: the fingerprint of every whole text as a signed 64-bit number."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = [fingerprint(t, shingle_words) for t in frame["text"]]
            yield pd.DataFrame({"id": frame["id"],
                                "bits": np.array(bits, dtype="u8").view("i8")})
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(batches, f"id {id_type}, bits bigint")
            .withColumnRenamed("id", id_col))


class BKTree:
    """Hamming-distance search tree; a node is ``[value, {distance: child}]``."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every stored value at most ``radius`` bits from ``value``."""
        pending = [self.root] if self.root else []
        while pending:
            node, children = pending.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            for step in range(distance - radius, distance + radius + 1):
                if step in children:
                    pending.append(children[step])


def _shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """A spanning set of the links inside one shard: at most one per fingerprint."""
    parent = {v: v for v in values}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    tree, links = BKTree(), []
    for value in values:
        for other in tree.within(value, radius):
            a, b = root(value), root(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
        tree.add(value)
    return links


def _blocks(count: int) -> list[tuple[int, int]]:
    """(shift, width) of ``count`` nearly equal blocks of 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """``x, y``: links that connect all ``bits`` of ``distinct`` differing in ``max_bits`` or fewer.

    Not every linked pair is returned, but the links have the same connected components.
    """
    keys = [F.struct(F.lit(n).alias("blocks"), *[
                F.shiftrightunsigned("bits", shift).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
                .alias(f"v{i}") for i, (shift, width) in enumerate(pair)])
            for n, pair in enumerate(combinations(_blocks(max_bits + 2), 2))]
    dealt = distinct.select("bits", F.explode(F.array(*keys)).alias("key")).select("key.*", "bits")
    shard = ["blocks", "v0", "v1"]
    shared = stored(dealt.groupBy(shard).agg(F.count("*").alias("n")).filter("n > 1").drop("n"),
                    "simhash-shards")
    rows = (dealt.join(shared, shard, "left_semi")
            .repartition(*shard).sortWithinPartitions(*shard, "bits"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, values, links = None, [], []
        for frame in frames:
            for *key, value in zip(*(frame[c].tolist() for c in [*shard, "bits"])):
                if key != current:
                    links += _shard_links(values, max_bits)
                    current, values = key, []
                values.append(value & 0xFFFFFFFFFFFFFFFF)
            yield _as_frame(links)
            links = []
        yield _as_frame(_shard_links(values, max_bits))

    return rows.mapInPandas(search, "x bigint, y bigint").distinct()


def _as_frame(links: list[tuple[int, int]]) -> pd.DataFrame:
    pairs = np.array(links, dtype="u8").reshape(-1, 2).view("i8")
    return pd.DataFrame({"x": pairs[:, 0], "y": pairs[:, 1]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``id_col, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest id that can
    be reached over links, the document itself included.  Null, empty and blank texts have
    the fingerprint zero and link like any other.  Copies share one tree node, so a large
    group of copies costs no more than one document.  A repeated id keeps all its rows; null
    ids are never a component's id unless it has no other.  An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash-bits")
    nodes = stored(marked.groupBy("bits").agg(F.min(id_col).alias("lowest")), "simhash-nodes")
    links = fingerprint_links(nodes.select("bits"), max_bits)
    reached = connected_components(links.select(F.col("x").alias("a"), F.col("y").alias("b")))
    nodes = stored(nodes.join(reached.withColumnRenamed("node", "bits"), "bits", "left")
                   .withColumn("component", F.coalesce("component", "bits")), "simhash-members")
    lowest = stored(nodes.groupBy("component").agg(F.min("lowest").alias("component_id")),
                    "simhash-components")
    classes = stored(nodes.join(lowest, "component").select("bits", "component_id"),
                     "simhash-classes")
    return marked.join(classes, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates; columns unchanged.

    The smallest id stays, and of several texts with this id the one of the smallest digest.
    """
    digest = text_digest(text_col)
    rows = (docs.groupBy(F.col(id_col).alias("marked_id"), digest.alias("marked_digest"))
            .agg(F.count("*").alias("n")))
    found = near_duplicates(docs.select(digest.alias("marked_digest"), text_col), "marked_digest",
                            text_col, shingle_words, max_bits)
    members = stored(rows.join(found.select("marked_digest", "component_id").distinct(),
                               "marked_digest"), "simhash-rows")
    row = F.struct(F.col("marked_id").isNull().alias("unnamed"), "marked_id", "marked_digest")
    groups = stored(members.groupBy("component_id").agg(F.sum("n").alias("size"), F.min(row).alias("first"))
                    .filter("size > 1").drop("size"), "simhash-groups")
    marked = members.join(groups, "component_id").withColumn("stays", row.eqNullSafe(F.col("first")))
    return drop_rows(docs, marked.filter("n > 1 or not stays"), id_col, text_col)
