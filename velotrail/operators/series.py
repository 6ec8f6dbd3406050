"""Window operators over ordered series (a ride's samples, an athlete's days, a route's points).

Every helper takes the partition and order columns, so a series never leaks into
another. Frames are chosen to stay linear in the partition size: forward fills
use a running frame, back fills of leading gaps use the whole-partition first
value, and look-ahead uses a descending-order running frame instead of a
``currentRow .. unboundedFollowing`` frame, which Spark evaluates quadratically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _order_cols(order: Sequence[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def series_window(partition: Sequence[str], order: Sequence[str], descending: bool = False) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy(*_order_cols(order, descending))


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def filled(c: str, w: WindowSpec) -> Column:
    """Forward fill, then back fill the leading gap from the first non-null value."""
    return F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(running(w)),
                      F.first(c, ignorenulls=True).over(whole(w)))


def fill_gaps(df: DataFrame, columns: Sequence[str], partition: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Each column takes its own value, else the nearest earlier non-null, else the nearest later one."""
    w = series_window(partition, order)
    return df.withColumns({c: filled(c, w) for c in columns})


def interpolate(df: DataFrame, columns: Sequence[str], partition: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Linear interpolation by row position between the nearest non-null neighbours.

    Trailing gaps take the last value; leading gaps take the first value.
    """
    w = series_window(partition, order)
    w_desc = series_window(partition, order, descending=True)
    pos = "__pos"
    out = df.withColumn(pos, F.row_number().over(w).cast("double"))
    prev_next = {}
    for c in columns:
        point = F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("v")))
        prev_next[f"__prev_{c}"] = F.last(point, ignorenulls=True).over(running(w))
        prev_next[f"__next_{c}"] = F.last(point, ignorenulls=True).over(running(w_desc))
    out = out.withColumns(prev_next)
    values = {}
    for c in columns:
        prev, nxt = F.col(f"__prev_{c}"), F.col(f"__next_{c}")
        between = prev["v"] + (nxt["v"] - prev["v"]) * (F.col(pos) - prev["p"]) / (nxt["p"] - prev["p"])
        values[c] = (F.when(F.col(c).isNotNull(), F.col(c).cast("double"))
                     .when(prev.isNotNull() & nxt.isNotNull(), between)
                     .when(prev.isNotNull(), prev["v"].cast("double"))
                     .otherwise(nxt["v"].cast("double")))
    out = out.withColumns(values)
    return out.drop(pos, *prev_next.keys())


def delta(c: str, w: WindowSpec) -> Column:
    """Difference from the previous row; null at the first row or when either value is null."""
    return F.col(c) - F.lag(c).over(w)


def rolling_mean(c: str, rows: int, w: WindowSpec) -> Column:
    """Mean over the current row and up to ``rows - 1`` earlier rows."""
    return F.avg(c).over(w.rowsBetween(-(rows - 1), Window.currentRow))


def training_windows(df: DataFrame, length: int, features: Sequence[str], label: str,
                     partition: Sequence[str] = ("activity_id",), order: Sequence[str] = ("timestamp", "seq"),
                     end_key: str = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """Row ``i`` (``i >= length``) with the features of rows ``i-length .. i-1`` and its own label.

    A series of ``N`` rows gives ``max(N - length, 0)`` windows; windows never cross partitions.
    """
    w = series_window(partition, order)
    row = F.array(*[F.col(f).cast("double") for f in features])
    out = df.select(
        *[F.col(p) for p in partition],
        F.col(end_key).alias("end_seq"),
        F.collect_list(row).over(w.rowsBetween(-length, -1)).alias("window"),
        F.col(label).cast("double").alias("label"),
        *[F.col(k) for k in keep],
    )
    return out.filter(F.size("window") == length)


def inference_windows(df: DataFrame, length: int, features: Sequence[str],
                      partition: Sequence[str] = ("activity_id",), order: Sequence[str] = ("timestamp", "seq"),
                      end_key: str = "seq", keep: Sequence[str] = ()) -> DataFrame:
    """Row ``i`` (``i >= length - 1``) with the features of rows ``i-length+1 .. i``.

    A series of ``N`` rows gives ``max(N - length + 1, 0)`` windows, including one ending at its last row.
    """
    w = series_window(partition, order)
    row = F.array(*[F.col(f).cast("double") for f in features])
    out = df.select(
        *[F.col(p) for p in partition],
        F.col(end_key).alias("end_seq"),
        *[F.col(k) for k in keep],
        F.collect_list(row).over(w.rowsBetween(-(length - 1), Window.currentRow)).alias("window"),
    )
    return out.filter(F.size("window") == length)
