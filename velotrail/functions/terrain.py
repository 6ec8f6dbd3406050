"""Slope, slope band and related terrain expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velotrail.constants import DESCENT_BANDS, SLOPE_BAND_UPPER_EDGES, SLOPE_BANDS, SLOPE_LIMIT_PCT


def slope_pct(rise: Column, run: Column, limit: float = SLOPE_LIMIT_PCT) -> Column:
    """``100 * rise / run`` clipped to ``[-limit, limit]``; 0 when ``run`` is 0 or either side is null.

    The null case is coalesced before clipping because ``greatest``/``least`` skip nulls.
    """
    raw = F.coalesce(F.try_divide(rise, run) * F.lit(100.0), F.lit(0.0))
    return F.least(F.lit(limit), F.greatest(F.lit(-limit), raw))


def slope_band(slope: Column) -> Column:
    """Right-closed slope band name; null for a null slope."""
    expr = F.when(slope.isNull(), F.lit(None).cast("string"))
    for band, edge in zip(SLOPE_BANDS, SLOPE_BAND_UPPER_EDGES):
        expr = expr.when(slope <= F.lit(edge), F.lit(band))
    return expr.otherwise(F.lit(SLOPE_BANDS[-1]))


def band_color(band: Column) -> Column:
    """Map colour of a band: descents are drawn blue, other bands keep their name."""
    return F.when(band.isin(*DESCENT_BANDS), F.lit("blue")).otherwise(band)


def positive_part(x: Column) -> Column:
    """``x`` when positive, else 0 (null counts as 0)."""
    return F.when(x > 0, x).otherwise(F.lit(0.0))


def watts_per_kg(watts: Column, kilos: Column) -> Column:
    """Power-to-weight ratio; null when the weight is 0 or either side is null."""
    return F.try_divide(watts.cast("double"), kilos.cast("double"))
