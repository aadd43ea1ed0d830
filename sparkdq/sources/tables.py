"""Reading sources by logical name, with declared schemas.

Every raw table is read with its declared ``StructType`` rather than an inferred one:
the scan then fails loudly on drift, and Catalyst prunes columns and pushes filters into
the Parquet reader as usual.  Lookups keep their text columns as text (``'+46'``,
``'040'`` and the code ``'NA'`` for Namibia must survive unchanged).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _D = T.TimestampNTZType(), T.DateType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the raw inputs and lookups, by logical table name.
SCHEMAS: dict[str, T.StructType] = {
    "raw_listings": _schema(("id", _L), ("name", _S), ("listing_url", _S), ("room_type", _S),
                            ("minimum_nights", _I), ("host_id", _L), ("price", _S),
                            ("created_at", _TS), ("updated_at", _TS)),
    "raw_hosts": _schema(("id", _L), ("name", _S), ("is_superhost", _S),
                         ("created_at", _TS), ("updated_at", _TS)),
    "raw_reviews": _schema(("listing_id", _L), ("date", _TS), ("reviewer_name", _S),
                           ("comments", _S), ("sentiment", _S)),
    "shop_orders": _schema(("order_id", _L), ("customer_id", _L), ("order_date", _D),
                           ("status", _S), ("amount", _MONEY), ("currency", _S),
                           ("loaded_at", _TS), ("created_at", _TS)),
    "shop_customers": _schema(("customer_id", _L), ("first_name", _S), ("last_name", _S),
                              ("email", _S), ("phone_number", _S), ("birthday", _S),
                              ("address", _S), ("country", _S), ("created_at", _TS),
                              ("loaded_at", _TS)),
    "category_orders": _schema(("order_id", _L), ("order_date", _D),
                               ("order_amount", _MONEY), ("category", _S)),
    "full_moons": _schema(("full_moon_date", _D)),
    "country_codes": _schema(("name", _S), ("alpha_2", _S), ("alpha_3", _S),
                             ("numeric_code", _S), ("region", _S), ("sub_region", _S),
                             ("phone_prefix", _S)),
    "places": _schema(("place", _S), ("city", _S), ("town", _S), ("village", _S),
                      ("country", _S), ("country_code", _S), ("priority", _I)),
    "run_results_raw": _schema(("line", _S), ("load_ts", _TS)),
    "manifests_raw": _schema(("line", _S), ("load_ts", _TS)),
    "freshness_raw": _schema(("line", _S), ("load_ts", _TS)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table by logical name with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def source_scan(spark: SparkSession, name: str, locations: Mapping[str, str]) -> DataFrame:
    """Read a source by logical name from a name -> location map.

    A location ending in ``.parquet`` or naming a folder is read as Parquet with the
    declared schema; a location of the form ``table:<db.name>`` is read from the catalog.
    """
    location = locations[name]
    if location.startswith("table:"):
        return spark.table(location[len("table:"):])
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(location)


def seed_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a headed, quoted UTF-8 CSV lookup with an explicit schema, never inferred.

    Declaring every code column as text keeps ``'+376'`` and ``'004'`` intact; an empty
    field reads as NULL.
    """
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8").option("mode", "FAILFAST")
            .schema(schema).csv(path))


class Sources:
    """Lazy access to the tables of one input folder, each read with its schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
