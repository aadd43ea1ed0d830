"""Splitting a table into clean rows and rows that name the rules they break."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class LostRowsError(RuntimeError):
    """The clean and the quarantined rows together are not the rows that came in."""


def failed_checks(rules: Mapping[str, Column]) -> Column:
    """Names of the rules that a row breaks, ascending.  A rule that is NULL is kept."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(broken, F.lit(name)) for name, broken in rules.items()])))


def row_checksum(rows: DataFrame) -> tuple:
    """Number of rows and an order-free checksum of their content."""
    content = F.xxhash64(*[F.struct(F.col(c)) for c in rows.columns])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(content.cast("decimal(38,0)"))).first())


def split_rows(rows: DataFrame, rules: Mapping[str, Column], columns: list[str],
               target: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` to ``target`` in two parts and return the clean and the quarantined rows.

    One pass tests all rules (broken where true) and writes each row to its part; only
    ``columns`` are kept, with ``failed_checks`` for quarantined rows.
    """
    tagged = rows.select(*columns, failed_checks(rules).alias("failed_checks"))
    tagged = tagged.withColumn("quarantined", F.size("failed_checks") > 0)
    tagged.write.partitionBy("quarantined").parquet(target)
    schema = T.StructType([*tagged.schema.fields[:-1], T.StructField("quarantined", T.BooleanType())])
    parts = rows.sparkSession.read.schema(schema).parquet(target)
    return (parts.filter("not quarantined").select(*columns),
            parts.filter("quarantined").select(*columns, "failed_checks"))


def check_complete(rows: DataFrame, clean: DataFrame, quarantined: DataFrame) -> None:
    """Raise ``LostRowsError`` unless the two parts together are exactly ``rows``."""
    before = row_checksum(rows)
    after = row_checksum(clean.unionByName(quarantined.select(*clean.columns)))
    if before != after:
        raise LostRowsError(f"{before[0]} rows came in, {after[0]} are stored, or their content differs")
