"""Load jobs that maintain state across runs: keyed upserts, type-2 history, backfills
and appends with schema drift.

Keyed upserts rewrite only the hash buckets of the key that a batch touches and switch to the
new files in one step.  History
and drift appends compute the next state of their table from the stored state and the
new batch and write it as a new version (``sparkdq.sources.sinks.VersionedTable``), so
a run never overwrites a table it is reading and a failed run leaves the last good
version in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdq.operators import incremental
from sparkdq.operators.quarantine import row_checksum
from sparkdq.sources.sinks import VersionedTable, append_table, read_if_exists, replace_run
from sparkdq.sources.storage import stored

BUCKET_COLUMN = "_bucket"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """The hash bucket of a key, stable across runs (``xxhash64``)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("long")


class BucketedTable:
    """A keyed table in buckets, each of which can be replaced without touching the others.

    The files of every merge go to a folder of their own.  A small versioned index tells which
    folder holds the current files of each bucket; committing its next version switches all
    buckets of a merge at once.  A merge that stops before that changes nothing, and files that
    are no longer in the index can be removed once no reader needs them.  Read it through ``rows``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.index = VersionedTable(spark, f"{self.root}/_index", "json")

    def folders(self) -> dict[int, str]:
        """The folder of every bucket (one small row a bucket)."""
        index = self.index.current(f"{BUCKET_COLUMN} long, folder string")
        return {} if index is None else {row[0]: row[1] for row in index.collect()}

    def rows(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """Current rows with their bucket, of all buckets or of some; None without any files."""
        folders = self.folders()
        paths = [f"{self.root}/{folder}/{BUCKET_COLUMN}={bucket}" for bucket, folder in folders.items()
                 if buckets is None or bucket in buckets]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("merge").withColumn(
            BUCKET_COLUMN, F.col(BUCKET_COLUMN).cast("long"))

    def replace(self, rows: DataFrame) -> None:
        """Write all rows of the buckets in ``rows`` and switch to them."""
        folder = f"merge={uuid.uuid4().hex}"
        # A large bucket is written by several tasks.
        (rows.hint("rebalance", F.col(BUCKET_COLUMN)).write.partitionBy(BUCKET_COLUMN)
         .parquet(f"{self.root}/{folder}"))
        written = rows.sparkSession.read.parquet(f"{self.root}/{folder}").select(BUCKET_COLUMN).distinct()
        folders = self.folders() | {row[0]: folder for row in written.collect()}
        self.index.commit(self.spark.createDataFrame(
            sorted(folders.items()), f"{BUCKET_COLUMN} long, folder string").coalesce(1))


def merge_into(spark: SparkSession, batch: DataFrame, keys: Sequence[str],
               order: Sequence[str], root: str, buckets: int = 64,
               bucket: Column | None = None) -> DataFrame:
    """Merge one batch into the keyed table at ``root``, rewriting only touched buckets.

    A key keeps the batch's greatest row by ``order``; rows with a NULL key are left out.  A
    batch whose columns or types differ from the table's is refused before anything is written.
    A stop at any moment leaves the table as it was, and a replayed batch changes nothing.

    ``bucket`` replaces the hash bucket with any expression that is a function of the
    key alone, e.g. ``floor(order_id / 1e6)`` for ids issued in time order, so that a
    day's batch touches few buckets.
    """
    table = BucketedTable(spark, root)
    current = table.rows()
    if current is not None:
        incremental.align_schema(current.drop(BUCKET_COLUMN), batch, "fail")
    best = incremental.latest_per_key(batch, keys, order)
    merged = best = stored(best.withColumn(BUCKET_COLUMN, key_bucket(keys, buckets) if bucket is None
                                           else bucket.cast("long")), "merge-batch")
    touched = {row[0] for row in best.select(BUCKET_COLUMN).distinct().collect()}
    affected = table.rows(touched)
    if affected is not None:
        merged = affected.join(best.select(*keys), list(keys), "left_anti").unionByName(best)
    if touched or current is None:
        table.replace(merged)
    current = table.rows()
    return best.drop(BUCKET_COLUMN) if current is None else current.drop(BUCKET_COLUMN)


def merge_batches(spark: SparkSession, batches: Iterable[DataFrame], keys: Sequence[str],
                  order: Sequence[str], root: str, buckets: int = 64) -> DataFrame:
    """Merge each batch into the keyed table at ``root`` (written after every batch).

    Within a batch a key keeps its greatest row by ``order`` (NULL lowest).  Rows with a
    NULL key cannot be merged; they are set aside in ``<root>_rejected``, where a replayed
    batch, known by the checksum of these rows, replaces its own.  Returns the final table.
    """
    table = None
    for batch in batches:
        rejected = incremental.null_key_rows(batch, keys)
        count, checksum = row_checksum(rejected)
        if count:
            replace_run(rejected, f"{root}_rejected", f"rows-{count}-{checksum}")
        table = merge_into(spark, batch, keys, order, root, buckets)
    return table


def snapshot_runs(spark: SparkSession, runs: Iterable[tuple[_dt.datetime, DataFrame]],
                  key: str, root: str, updated_at: str | None = None,
                  check_cols: Sequence[str] | None = None) -> DataFrame:
    """Type-2 history over a series of full extracts, written after every run.

    With ``updated_at`` the timestamp strategy versions rows by that column; with
    ``check_cols`` the check strategy versions on changes of those columns.  Keys
    missing from an extract are closed at its ``as_of``.  Returns the final history.
    """
    table = VersionedTable(spark, root)
    for as_of, extract in runs:
        history = table.current()
        if updated_at is not None:
            nxt = incremental.scd2_timestamp(history, extract, key, updated_at, as_of)
        else:
            nxt = incremental.scd2_check(history, extract, key, list(check_cols or ()), as_of)
        table.commit(nxt)
    return table.current()


def backfill(spark: SparkSession, source: DataFrame, target_path: str, ts_col: str,
             start, end, key: Sequence[str] | None = None) -> DataFrame:
    """Append the rows of ``source`` in ``[start, end)`` to the existing table at
    ``target_path``; nothing happens when the target is missing or a bound is unset."""
    target = read_if_exists(spark, target_path)
    rows = incremental.backfill_range(target, source, ts_col, start, end, key)
    if target is None:
        return rows
    return append_table(rows, target_path)


def append_drifted(spark: SparkSession, batch: DataFrame, root: str,
                   on_change: str = "sync_all_columns") -> DataFrame:
    """Append a batch whose schema may differ from the stored table's.

    ``fail`` raises before anything is written; ``sync_all_columns`` rewrites the table
    (as a new version) with the batch's columns and types, target rows aligned.
    """
    table = VersionedTable(spark, root)
    current = table.current()
    if current is None:
        return table.commit(batch)
    incremental.align_schema(current, batch, on_change)
    return table.commit(incremental.append_with_schema_sync(current, batch, on_change))
