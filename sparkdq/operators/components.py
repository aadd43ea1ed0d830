"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdq.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``links (a, b)``.

    The component is the smallest node id that can be reached.  Each step points every
    node at its smallest neighbour: first for the neighbours above it, then for those below
    it.  Distances to the smallest node shrink geometrically, so chains of length n take
    about log(n) steps; the loop ends when a step changes nothing.  Every step is an
    aggregate and a join of (long, long) rows, written to shared storage.
    """
    edges = stored(links.filter("a <> b")
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "component-links")
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(both.groupBy("u").agg(F.min("v").alias("m"))
                        .select("u", F.least("u", "m").alias("m")), "component-minima")
        wide = (both.filter("v > u").join(lowest, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        wide = stored(wide, "component-large-stars")
        lowest = stored(wide.groupBy("u").agg(F.min("v").alias("m")), "component-minima")
        narrow = (wide.join(lowest, "u").filter("v <> m")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = stored(narrow.unionByName(lowest.withColumnRenamed("m", "v")).distinct(),
                       "component-small-stars")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges: equal before and after means no change."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"),
                           F.sum(F.expr("cast(xxhash64(v, u) as decimal(38, 0))"))).first())
