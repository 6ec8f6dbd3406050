import math

import pytest
from pyspark.sql import functions as F

from velotrail.functions import (band_color,
                                 slope_band, slope_pct)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("rise,run,expected", [
    (4.0, 100.0, 4.0), (10.0, 100.0, 10.0), (1.0, 0.0, 0.0), (-15.0, 100.0, -15.0),
    (500.0, 100.0, 100.0), (-500.0, 100.0, -100.0), (None, 100.0, 0.0), (5.0, None, 0.0),
])
def test_slope_pct(spark, rise, run, expected):
    v = one(spark, slope_pct(F.lit(rise).cast("double"), F.lit(run).cast("double")))
    assert v == pytest.approx(expected)


@pytest.mark.parametrize("slope,band", [
    (-100.0, "dh_extreme"), (-15.0, "dh_extreme"), (-14.9, "dh"), (-1.0, "dh"), (-0.5, "green"), (4.0, "green"),
    (4.01, "yellow"), (8.0, "yellow"), (12.0, "orange"), (20.0, "red"), (20.5, "black"), (100.0, "black"),
])
def test_slope_band_is_right_closed(spark, slope, band):
    assert one(spark, slope_band(F.lit(slope))) == band


def test_band_color(spark):
    assert one(spark, band_color(F.lit("dh"))) == "blue"
    assert one(spark, band_color(F.lit("dh_extreme"))) == "blue"
    assert one(spark, band_color(F.lit("red"))) == "red"
