"""Jobs: operators wired to the rentals and shop tables.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the input tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that store results take an optional
``warehouse`` folder; by default each run writes under a fresh folder of the session's
warehouse root (see ``sparkdq.session``).  ``as_of`` replaces the wall clock: it
defaults to the data set's cut-off, the first of December 2026.
"""

from __future__ import annotations

import datetime as _dt

# Cut-off of the data set: the moment "now" for checks, profiles and freshness.
DEFAULT_AS_OF = _dt.datetime(2026, 12, 1, 0, 0, 0)
