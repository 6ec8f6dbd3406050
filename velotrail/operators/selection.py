"""Filters and key joins over listings, calendars and sample tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.functions.timeparts import day_of, ntz_midnight


def in_date_range(df: DataFrame, column: str, start: _dt.date | str, end: _dt.date | str | None = None) -> DataFrame:
    """Rows whose timestamp is at or after ``start`` 00:00 and, with ``end``, before 00:00 of the day after it.

    Both bounds are ``TIMESTAMP_NTZ`` literals, so the predicate reaches the Parquet scan.
    """
    cond = F.col(column) >= ntz_midnight(start)
    if end is not None:
        cond = cond & (F.col(column) < ntz_midnight(day_of(end) + _dt.timedelta(days=1)))
    return df.filter(cond)


def by_ids(df: DataFrame, key: str, ids: Sequence) -> DataFrame:
    """Rows whose ``key`` is one of a short literal list of ids."""
    return df.filter(F.col(key).isin(list(ids)))


def rows_for(df: DataFrame, ids: DataFrame, key: str = "activity_id") -> DataFrame:
    """Rows of ``df`` whose key appears in the table ``ids`` (a semi join)."""
    return df.join(ids.select(key).distinct(), key, "left_semi").select(*df.columns)


def paired_activity_ids(events: DataFrame) -> DataFrame:
    """Distinct non-null ride ids claimed by calendar events."""
    return (events.filter(F.col("paired_activity_id").isNotNull())
            .select(F.col("paired_activity_id").alias("activity_id")).distinct())


def exclude_planned(df: DataFrame, events: DataFrame, key: str = "activity_id") -> DataFrame:
    """Rows of ``df`` whose ride no calendar event claims.

    An anti join, not ``NOT IN``: unpaired events (NULL) exclude nothing.
    """
    claimed = paired_activity_ids(events).withColumnRenamed("activity_id", key)
    return df.join(claimed, key, "left_anti")


def planned_workouts_export(events: DataFrame) -> DataFrame:
    """Events with their paired ride, ``N/A`` where none, in export column order."""
    return events.select(
        "athlete_id",
        F.coalesce(F.col("paired_activity_id"), F.lit("N/A")).alias("paired_activity_id"),
        "id",
        "start_date_local",
    )


def cached_activity_ids(*id_tables: DataFrame) -> DataFrame:
    """Distinct activity ids present in any of the given tables (each with an ``activity_id`` column)."""
    ids = None
    for t in id_tables:
        part = t.select("activity_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def pending_activities(listing: DataFrame, cached_ids: DataFrame) -> DataFrame:
    """One row per listed activity with status ``cached`` or ``pending``."""
    distinct_listing = listing.dropDuplicates(["activity_id"]).select(
        "activity_id", "athlete_id", "start_date_local", "type")
    flagged = distinct_listing.join(cached_ids.withColumn("__cached", F.lit(True)), "activity_id", "left")
    return flagged.select(
        "activity_id", "athlete_id", "start_date_local", "type",
        F.when(F.col("__cached"), F.lit("cached")).otherwise(F.lit("pending")).alias("status"))


def planned_versus_done(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Per athlete and week (its Monday): workouts planned and ridden, and their planned and actual time and load.

    A workout is done if its paired activity is listed. NULL and NaN add nothing; an activity
    that several workouts name counts for each. Weeks are summed in one aggregate over the
    workouts, joined to the distinct listing by activity.
    """
    load = F.nanvl(F.col("training_load"), F.lit(None).cast("double"))
    actual = listing.dropDuplicates(["activity_id"]).select(
        F.col("activity_id").alias("paired_activity_id"), F.lit(1).alias("listed"), F.col("moving_time").alias("done_time"), load.alias("load_done"))
    workouts = events.filter(F.col("category") == "WORKOUT").select(
        "athlete_id", F.trunc(F.to_date("start_date_local"), "week").alias("week"), "paired_activity_id", "moving_time", load.alias("load_planned"))

    def total(c: str, kind: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast(kind)

    return workouts.join(actual, "paired_activity_id", "left").groupBy("athlete_id", "week").agg(
        F.count(F.lit(1)).alias("planned"), F.count("listed").alias("done"),
        total("moving_time", "bigint").alias("planned_seconds"), total("done_time", "bigint").alias("done_seconds"),
        total("load_planned", "double").alias("planned_load"), total("load_done", "double").alias("done_load"))
