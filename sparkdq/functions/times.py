"""Zone-less timestamp literals.

A Python ``datetime`` passed to ``lit`` becomes a zoned timestamp interpreted in the
process or session time zone; casting it to ``TIMESTAMP_NTZ`` then depends on that zone.
Building the literal from ISO text keeps the wall-clock value exact whatever the
cluster's default zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ntz_lit(value: _dt.datetime | _dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal with exactly this wall-clock value (dates: midnight)."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(text).cast(T.TimestampNTZType())
