"""Incremental loads, upserts, schema alignment and type-2 history.

Each operator takes the current state of a target and a new batch and returns either the
rows to append or the next state of the target.  Plain Parquet has no transactions, so
a next state is written to a new location by the caller; nothing here overwrites a table
while reading it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdq.functions.text import stable_key
from sparkdq.functions.times import ntz_lit


class SchemaDriftError(ValueError):
    """The batch's columns or types differ from the target's."""


def _ts(value) -> Column:
    return ntz_lit(value)


# -------------------------------------------------------------------- appends

def incremental_append(target: DataFrame | None, source: DataFrame, ts_col: str) -> DataFrame:
    """Rows of ``source`` to append to ``target``.

    With no target, or an empty one, every row is new.  Otherwise only rows strictly
    newer than the target's latest ``ts_col`` are; equal and late timestamps are not.
    The target's maximum is a scalar subquery, so the source filter stays distributed.
    """
    if target is None:
        return source
    latest = target.select(F.max(ts_col)).scalar()
    return source.filter(latest.isNull() | (F.col(ts_col) > latest))


def backfill_range(target: DataFrame | None, source: DataFrame, ts_col: str,
                   start: _dt.datetime | _dt.date | None, end: _dt.datetime | _dt.date | None,
                   key: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``source`` with ``start <= ts_col < end`` to append to ``target``.

    Applies only when both bounds are given and the target exists (else nothing).
    Without a key every row in range is appended, as a keyless fact does; with ``key``
    rows already present in the target are left out, which makes the backfill
    idempotent.
    """
    if target is None or start is None or end is None:
        return source.limit(0)
    rows = source.filter((F.col(ts_col) >= _ts(start)) & (F.col(ts_col) < _ts(end)))
    if key:
        rows = rows.join(target.select(*key).distinct(), list(key), "left_anti")
    return rows


# -------------------------------------------------------------------- upserts

def latest_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), then by the remaining
    columns, so the choice is deterministic.  Rows with a NULL key are dropped.

    Uses ``max(struct(...))`` in a grouped aggregate, which combines on the map side.
    """
    rest = [c for c in batch.columns if c not in keys and c not in order]
    ordered = list(order) + rest
    not_null = None
    for k in keys:
        term = F.col(k).isNotNull()
        not_null = term if not_null is None else not_null & term
    best = (batch.filter(not_null).groupBy(*keys)
            .agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")))
    return best.select(*[F.col(k) for k in keys],
                       *[F.col(f"_best.{c}").alias(c) for c in ordered]).select(*batch.columns)


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 order: Sequence[str] = ()) -> DataFrame:
    """Next state of ``target`` after merging ``source`` on ``keys``.

    Target rows whose key appears in the batch are replaced; other batch rows are
    inserted.  The batch is first reduced to one row per key (greatest by ``order``).
    NULL keys never match and are not loaded.  Merging the same batch twice gives the
    same state.
    """
    batch = latest_per_key(source, keys, order)
    if target is None:
        return batch
    target = align_schema(target, batch, "sync_all_columns")
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch)


def null_key_rows(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of a batch that cannot be merged because a key column is NULL."""
    cond = None
    for k in keys:
        term = F.col(k).isNull()
        cond = term if cond is None else cond | term
    return source.filter(cond)


# ---------------------------------------------------------------- schema drift

def schema_changes(target: DataFrame, source: DataFrame) -> dict[str, list[str]]:
    """Added, removed and retyped columns of ``source`` relative to ``target``."""
    t = {f.name: f.dataType for f in target.schema.fields}
    s = {f.name: f.dataType for f in source.schema.fields}
    return {
        "added": [c for c in s if c not in t],
        "removed": [c for c in t if c not in s],
        "retyped": [c for c in s if c in t and s[c] != t[c]],
    }


def align_schema(target: DataFrame, source: DataFrame, on_change: str = "fail") -> DataFrame:
    """Target rows fitted to the batch's schema.

    ``fail`` raises ``SchemaDriftError`` on any added, removed or retyped column.
    ``sync_all_columns`` gives the batch's columns and types: new columns NULL, removed
    ones dropped, retyped ones cast.  ``append_new_columns`` adds new columns only.
    ``ignore`` keeps the target's columns.
    """
    changes = schema_changes(target, source)
    if on_change == "fail":
        if any(changes.values()):
            raise SchemaDriftError(f"schema changed: {changes}")
        return target.select(*source.columns)
    if on_change == "ignore":
        return target
    tcols = set(target.columns)
    if on_change == "append_new_columns":
        extra = [F.lit(None).cast(source.schema[c].dataType).alias(c)
                 for c in changes["added"]]
        return target.select(*target.columns, *extra)
    if on_change != "sync_all_columns":
        raise ValueError(f"unknown on_change {on_change!r}")
    return target.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in tcols else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in source.schema.fields])


def append_with_schema_sync(target: DataFrame, batch: DataFrame,
                            on_change: str = "sync_all_columns") -> DataFrame:
    """Target rows aligned to the batch, followed by the batch rows."""
    aligned = align_schema(target, batch, on_change)
    if on_change in ("ignore", "append_new_columns"):
        batch = align_schema(batch, aligned, "sync_all_columns")
    return aligned.unionByName(batch)


# ------------------------------------------------------------- type-2 history

SCD_COLUMNS = ("scd_id", "valid_from", "valid_to")


def _version(source_cols: Sequence[str], prefix: str, key: str, valid_from: Column,
             valid_to: Column) -> Column:
    """One history row as a struct: the source columns then the SCD columns."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in source_cols],
                    stable_key(F.col(f"{prefix}{key}"), valid_from).alias("scd_id"),
                    valid_from.alias("valid_from"), valid_to.alias("valid_to"))


def _scd2(history: DataFrame | None, source: DataFrame, key: str, as_of,
          changed: Column, new_from_change: Column, first_from: Column,
          return_from: Column, invalidate_hard_deletes: bool) -> DataFrame:
    """Shared plan of both type-2 strategies.

    Open versions are full-outer-joined to the source on the key (one shuffle of each
    side by key); each joined row emits zero, one or two history rows through
    ``explode``; closed history passes through untouched.
    """
    cols = source.columns
    dup = source.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"source has repeated values of key {key!r}")
    src = source.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    null_ts = F.lit(None).cast(T.TimestampNTZType())
    if history is None:
        first = src.select(F.explode(F.array(_version(cols, "s_", key, first_from, null_ts)))
                           .alias("_v")).select("_v.*")
        return first
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull()).select(
        *[F.col(c).alias(f"o_{c}") for c in history.columns])
    last_to = closed.groupBy(F.col(key).alias("l_key")).agg(F.max("valid_to").alias("last_to"))
    j = (open_.join(src, open_[f"o_{key}"] == src[f"s_{key}"], "full_outer")
         .join(last_to, F.coalesce(F.col(f"o_{key}"), F.col(f"s_{key}")) == F.col("l_key"), "left"))
    has_o, has_s = F.col(f"o_{key}").isNotNull(), F.col(f"s_{key}").isNotNull()
    keep_open = F.struct(*[F.col(f"o_{c}").alias(c) for c in history.columns])

    def close_open_at(ts: Column) -> Column:
        return F.struct(*[(ts if c == "valid_to" else F.col(f"o_{c}")).alias(c)
                          for c in history.columns])

    is_change = has_o & has_s & F.coalesce(changed, F.lit(False))
    new_from = F.greatest(new_from_change, F.col("o_valid_from"))
    rows = F.when(is_change, F.array(
        close_open_at(new_from), _version(cols, "s_", key, new_from, null_ts)))
    rows = rows.when(has_o & has_s, F.array(keep_open))
    if invalidate_hard_deletes:
        rows = rows.when(has_o, F.array(close_open_at(_ts(as_of))))
    else:
        rows = rows.when(has_o, F.array(keep_open))
    returning = F.col("last_to").isNotNull()
    start = F.when(returning, return_from).otherwise(first_from)
    rows = rows.otherwise(F.array(_version(cols, "s_", key, start, null_ts)))
    current = j.select(F.explode(rows).alias("_v")).select("_v.*")
    return closed.unionByName(current.select(*history.columns))


def scd2_timestamp(history: DataFrame | None, source: DataFrame, key: str,
                   updated_at: str, as_of, invalidate_hard_deletes: bool = True) -> DataFrame:
    """Next type-2 history by the timestamp strategy.

    A key seen first opens a version at its ``updated_at`` (``as_of`` if NULL).  A
    source ``updated_at`` later than the open version's ``valid_from`` closes it then and
    opens the new values then, so every version lasts some time.  A key missing from the
    (full) source closes at ``as_of``; when it returns it opens at the later of its
    ``updated_at`` and its last ``valid_to``.
    Replaying a batch changes nothing.
    """
    s_upd = F.col(f"s_{updated_at}")
    return _scd2(history, source, key, as_of,
                 changed=s_upd > F.col("o_valid_from"),
                 new_from_change=s_upd,
                 first_from=F.coalesce(s_upd, _ts(as_of)),
                 return_from=F.greatest(s_upd, F.col("last_to")),
                 invalidate_hard_deletes=invalidate_hard_deletes)


def scd2_check(history: DataFrame | None, source: DataFrame, key: str,
               check_cols: Sequence[str], as_of,
               invalidate_hard_deletes: bool = True) -> DataFrame:
    """Next type-2 history by the check strategy.

    A change is a null-safe difference in any of ``check_cols``; it closes the open
    version at ``as_of`` and opens the source values at ``as_of``.  Changes in other
    columns open nothing.  Deletes and returns behave as in ``scd2_timestamp`` with
    ``as_of`` as the time of change.
    """
    changed = None
    for c in check_cols:
        term = ~F.col(f"s_{c}").eqNullSafe(F.col(f"o_{c}"))
        changed = term if changed is None else changed | term
    at = _ts(as_of)
    return _scd2(history, source, key, as_of, changed=changed, new_from_change=at,
                 first_from=at, return_from=F.greatest(at, F.col("last_to")),
                 invalidate_hard_deletes=invalidate_hard_deletes)
