"""Writing results: publish, append with a run stamp, audit rows, schema contracts and
versioned tables.

Plain Parquet has no transactions, so a table that is rewritten from its own contents
is never overwritten while it is being read: histories are written as a new version
(``VersionedTable``), and keyed merges write new files for the buckets they touch
(``sparkdq.plans.loads.BucketedTable``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdq.functions.times import ntz_lit


class ContractError(ValueError):
    """A DataFrame does not match its declared column contract."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path`` (resolving it reads only the footer)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def publish(df: DataFrame, target: str, kind: str = "table") -> DataFrame:
    """Expose a result as a temporary view (``kind='view'``) or replace a table.

    For a table, ``target`` is a path; the table is overwritten and read back, so the
    returned DataFrame starts from the stored rows rather than the input's lineage.
    """
    if kind == "view":
        df.createOrReplaceTempView(target)
        return df.sparkSession.table(target)
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def append_table(df: DataFrame, target: str) -> DataFrame:
    """Append rows to a table, creating it on first use; returns the whole table."""
    df.write.mode("append").parquet(target)
    return df.sparkSession.read.parquet(target)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when it has not been created yet."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def replace_run(df: DataFrame, target: str, run: str) -> DataFrame:
    """Add the rows of one run to a table, in place of those an earlier attempt of the same
    run left there; returns them as stored."""
    (df.withColumn("_run", F.lit(run)).write.mode("overwrite").partitionBy("_run")
     .option("partitionOverwriteMode", "dynamic").parquet(target))
    schema = T.StructType([*df.schema.fields, T.StructField("_run", T.StringType())])
    return (df.sparkSession.read.schema(schema).parquet(target)
            .filter(F.col("_run") == run).drop("_run"))


def append_history(df: DataFrame, target: str, as_of: _dt.datetime,
                   stamp_col: str = "profiled_at") -> DataFrame:
    """Append a batch stamped with ``as_of``, replacing an earlier batch of the same time;
    returns the stamped batch as stored."""
    stamped = df if stamp_col in df.columns else df.withColumn(
        stamp_col, ntz_lit(as_of))
    return replace_run(stamped, target, f"at-{as_of:%Y%m%dT%H%M%S%f}")


AUDIT_SCHEMA = T.StructType([T.StructField("model_name", T.StringType(), True),
                             T.StructField("run_timestamp", T.TimestampNTZType(), True)])


def audit_log(spark: SparkSession, built_tables: list[str], as_of: _dt.datetime,
              target: str) -> DataFrame:
    """Record one ``(model_name, run_timestamp)`` row per table built, replacing those of an
    earlier attempt at the same time; returns the rows."""
    rows = spark.createDataFrame([(name, as_of) for name in built_tables], AUDIT_SCHEMA)
    return replace_run(rows, target, f"at-{as_of:%Y%m%dT%H%M%S%f}")


def enforce_contract(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check column names and types against a declared contract, matching by name.

    Raises ``ContractError`` naming every missing, extra or retyped column; otherwise
    returns the columns in the contract's order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    declared = {f.name: f.dataType for f in schema.fields}
    problems = [f"missing column {n}" for n in declared if n not in actual]
    problems += [f"undeclared column {n}" for n in actual if n not in declared]
    problems += [f"column {n} is {actual[n].simpleString()}, declared {t.simpleString()}"
                 for n, t in declared.items() if n in actual and actual[n] != t]
    if problems:
        raise ContractError("; ".join(problems))
    return df.select(*[F.col(n) for n in declared])


class VersionedTable:
    """A table whose successive states are written to ``<root>/version=<n>`` folders.

    A merge or history step computes the next state from the current one; writing it
    to a new folder means no table is ever overwritten while it is being read.  The
    current state is the folder with the greatest version among those whose write was
    completed; a table without rows is a state like any other.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self._version: int | None = None

    def version(self) -> int:
        if self._version is None:
            complete = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/version=*/_SUCCESS")
            files = complete.getFileSystem(self.spark._jsc.hadoopConfiguration())
            self._version = max((int(found.getPath().getParent().getName().split("=")[1])
                                 for found in files.globStatus(complete) or ()), default=0)
        return self._version

    def current(self, schema: str | None = None) -> DataFrame | None:
        """The current state; text formats need a ``schema``."""
        v = self.version()
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.format(self.file_format).load(f"{self.root}/version={v}") if v else None

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it as stored."""
        nxt = self.version() + 1
        df.write.mode("overwrite").format(self.file_format).save(f"{self.root}/version={nxt}")
        self._version = nxt
        return self.current(df._jdf.schema().toDDL())
