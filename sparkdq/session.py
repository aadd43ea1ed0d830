"""Session settings and shared storage locations.

All jobs run with the session time zone pinned to UTC (the raw timestamps are zone-less
UTC wall times) and with adaptive query execution on, so that shuffle partition counts,
join strategies and skewed partitions are re-planned from runtime statistics.

Tables that jobs write go under a shared *warehouse root*: the setting
``spark.sparkdq.warehouse`` when present, else ``spark.sql.warehouse.dir``.  On a cluster
one of them must name shared storage: Spark's own default is a local folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.sparkdq.warehouse"

# Settings every job relies on.  AQE and its skew-join split matter most: raw_reviews
# has one listing holding about a tenth of all rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sparkdq", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; zone-less timestamps are UTC wall times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the warehouse root for one run of a job.

    Each run gets its own folder so that a job that creates tables on first use sees a
    first use, and two runs never write into each other's tables.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/sparkdq_runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
