"""Daily wellness: loads, starting loads, weight, threshold power, watts per kilogram."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.constants import WELLNESS_COLUMNS
from velotrail.functions.terrain import watts_per_kg
from velotrail.operators.series import filled, series_window
from velotrail.sources.tables import nan_as_null, require_columns


def first_eftp(sport_info: str = "sportInfo"):
    """eFTP of the first ``sportInfo`` entry; null for a null or empty list or a null eftp."""
    return nan_as_null(F.get(F.col(sport_info), 0)["eftp"].cast("double"))


def iso_date(c: str, what: str):
    """``c`` read as a ``yyyy-MM-dd`` date; the query fails on a value that is not one."""
    parsed = F.try_to_timestamp(F.col(c).cast("string"), F.lit("yyyy-MM-dd")).cast("date")
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"{what}: cannot read a date from {c}="), F.coalesce(F.col(c), F.lit("NULL")))))


def prepare_wellness(raw: DataFrame) -> DataFrame:
    """One row per athlete and date from raw daily records.

    Only the latest ``updated`` version of a day counts. Per athlete in date order:
    weight and eFTP are forward- then back-filled, the starting loads are the
    previous row's loads, and watts per kilogram is eFTP over weight.

    One exchange on ``athlete_id``: the de-duplication and the series windows share
    its partitioning and sort.
    """
    require_columns(raw, ["athlete_id", "id", "ctl", "atl", "updated"], "wellness records")
    weight = nan_as_null(F.col("weight").cast("double")) if "weight" in raw.columns else F.lit(None).cast("double")
    eftp = first_eftp() if "sportInfo" in raw.columns else F.lit(None).cast("double")
    days = raw.select(
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        iso_date("id", "wellness records").alias("date"),
        F.col("updated"),
        nan_as_null(F.col("ctl").cast("double")).alias("ctl"),
        nan_as_null(F.col("atl").cast("double")).alias("atl"),
        weight.alias("weight"),
        eftp.alias("eftp"),
    )
    by_version = series_window(["athlete_id"], ["date", "updated"])
    latest = days.withColumn("__next_date", F.lead("date").over(by_version)).filter(
        F.col("__next_date").isNull() | (F.col("__next_date") != F.col("date"))).drop("__next_date", "updated")
    w = series_window(["athlete_id"], ["date"])
    prepared = latest.select(
        "athlete_id", "date", "atl", "ctl",
        F.lag("ctl").over(w).alias("ctl_start"),
        F.lag("atl").over(w).alias("atl_start"),
        filled("weight", w).alias("weight"),
        filled("eftp", w).alias("eftp"),
    )
    return prepared.withColumn("watt_kg", watts_per_kg(F.col("eftp"), F.col("weight"))).select(*WELLNESS_COLUMNS)


def latest_wellness(prepared: DataFrame) -> DataFrame:
    """Each athlete's prepared row with the greatest date."""
    cols = [c for c in prepared.columns if c != "athlete_id"]
    latest = prepared.groupBy("athlete_id").agg(F.max_by(F.struct(*cols), "date").alias("__row"))
    return latest.select("athlete_id", *[F.col("__row")[c].alias(c) for c in cols])
