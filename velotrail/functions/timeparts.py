"""Zone-free timestamp helpers.

Sample times are wall-clock ``TIMESTAMP_NTZ`` values. These helpers avoid any
conversion through the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 wall-clock time to ``ts`` (a ``TIMESTAMP_NTZ``)."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)


def epoch_millis_to_wall_clock(millis: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ`` (no zone shift)."""
    return F.timestamp_add("MILLISECOND", millis.cast("long"), F.expr(_EPOCH_NTZ))


def day_of(day: _dt.date | str) -> _dt.date:
    """A date given as such, as ``yyyy-mm-dd`` or as ``dd/mm/yyyy``."""
    if isinstance(day, _dt.date):
        return day
    return _dt.datetime.strptime(day, "%d/%m/%Y" if "/" in day else "%Y-%m-%d").date()


def ntz_midnight(day: _dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal at 00:00 of ``day`` (see ``day_of``); folds to a constant the scan can push down."""
    return F.expr(f"TIMESTAMP_NTZ'{day_of(day).isoformat()} 00:00:00'")
