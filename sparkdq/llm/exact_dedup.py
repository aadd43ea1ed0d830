"""Exact duplicates by progressive refinement: length, then prefix hash, then full digest.

Copies must agree in length and in their first characters, so most documents leave the
search after looking at two narrow keys.  Only groups that survive both are compared by
the SHA-256 digest of the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdq.sources.storage import stored

# The bitmap that tells which texts to look at has 2^26 bits (8 MB), in pages of 2^15.
_PLACES, _PAGE = 26, 15


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 200) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; null counts as empty, so all null and empty texts form
    one group.  The largest id of a group stays.  Rows that repeat an id with the same text
    are counted in ``group_size`` and stay or go together.  A null id never wins over
    another one; a group holding only null ids keeps its rows.  An empty table gives no
    rows, and columns other than the two named are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = stored(docs.select(
        F.col(id_col).alias("_id"),
        F.octet_length(text).alias("length"),
        F.xxhash64(F.left(text, F.lit(prefix_chars))).alias("prefix"),
        F.sha2(text, 256).alias("digest")), "dedup-keys")
    repeated = F.col("n") > 1
    lengths = stored(keys.groupBy("length").agg(F.count("*").alias("n"))
                     .filter(repeated).select("length"), "dedup-lengths")
    prefixes = stored(keys.join(lengths, "length", "left_semi")
                      .groupBy("length", "prefix").agg(F.count("*").alias("n"))
                      .filter(repeated).select("length", "prefix"), "dedup-prefixes")
    groups = stored(keys.join(prefixes, ["length", "prefix"], "left_semi")
                    .groupBy("digest").agg(F.count("*").alias("n"), F.max("_id").alias("keep_id"))
                    .filter(repeated), "dedup-groups")
    return keys.join(groups, "digest", "left").select(
        F.col("_id").alias(id_col),
        F.coalesce("keep_id", "_id").alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("digest").alias("text_sha256"))


def text_digest(text_col: str) -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def with_listed_digest(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: whether ``digest`` may be one of ``digests``, by a bitmap.

    False is certain.  The bitmap goes to every task and has a fixed size, so no row moves; with
    more digests, more rows are ``listed`` by chance: 2 % for a million, 14 % for ten million.
    """
    place = F.xxhash64("digest").bitwiseAND(F.lit((1 << _PLACES) - 1))
    page, bit = F.shiftright(place, _PAGE).alias("page"), place.bitwiseAND(F.lit((1 << _PAGE) - 1))
    bitmaps = stored(digests.select(page, bit.alias("bit")).groupBy("page")
                     .agg(F.bitmap_construct_agg("bit").alias("bits")), "dedup-bitmaps")
    byte = F.expr("cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int)")
    listed = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    return (rows.withColumns({"page": page, "bit": bit}).join(F.broadcast(bitmaps), "page", "left")
            .withColumn("listed", F.coalesce(listed, F.lit(False))).drop("page", "bit", "bits"))


def drop_rows(docs: DataFrame, marked: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows that ``marked`` names by id and text; columns unchanged.

    ``marked`` has ``marked_id, marked_digest, stays``.  Where ``stays`` is true, one of the rows
    with this id and text stays: the first by its other columns.  Rows travel as one value, so
    their columns may have any names.  Only rows whose text may be marked are moved to be compared.
    """
    marked = stored(marked.select("marked_id", "marked_digest", "stays"), "dedup-marked")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       text_digest(text_col).alias("digest"))
    rows = with_listed_digest(rows, marked.select(F.col("marked_digest").alias("digest")))
    others, rows = rows.filter(~F.col("listed")), rows.filter("listed")
    same = F.col("id").eqNullSafe(F.col("marked_id")) & (F.col("digest") == F.col("marked_digest"))
    rest = F.struct(*[F.col("row")[c].alias(c) for c in docs.columns if c != text_col])
    repeated = (rows.join(marked.filter("stays"), same, "left_semi").groupBy("id", "digest")
                .agg(F.min_by("row", F.struct(F.to_json(rest), F.col("row")[text_col].isNull()))
                     .alias("row")))
    return (others.select("row").unionByName(rows.join(marked, same, "left_anti").select("row"))
            .unionByName(repeated.select("row")).select("row.*"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, that of the largest id; columns unchanged."""
    copies = (exact_duplicates(docs, id_col, text_col).filter("group_size > 1")
              .groupBy(F.col(id_col).alias("marked_id"), F.col("text_sha256").alias("marked_digest"))
              .agg(F.count("*").alias("n"), F.first("kept").alias("stays")))
    return drop_rows(docs, copies.filter("n > 1 or not stays"), id_col, text_col)
