"""Per-ride operators over the sample table.

Sample geometry and gap fills run per ride and time span (see
``velotrail.operators.spans``): the samples are shuffled once, on
``(activity_id, span)``, and no task holds more than one span of one ride.
The per-day and per-athlete results that follow are partial (map-side)
aggregates, so the fleet account that logs many rides does not concentrate work.
``drop_repeated_records`` and ``attach_wellness`` work in whole-ride windows
and joins on ``activity_id``, for the jobs that still partition by ride.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrail.constants import REQUIRED_SAMPLE_COLUMNS, SLOPE_BANDS, WELLNESS_CONTEXT
from velotrail.functions.terrain import positive_part, slope_band, slope_pct
from velotrail.functions.timeparts import seconds_between
from velotrail.operators import spans
from velotrail.operators.series import series_window
from velotrail.sources.tables import require_columns

RIDE = ("activity_id",)
RIDE_ORDER = ("timestamp", "seq")


def ride_window():
    return series_window(RIDE, RIDE_ORDER)


def drop_repeated_records(samples: DataFrame) -> DataFrame:
    """Keep one of each run of exact copies, inside the per-ride sort.

    Copies share ``(activity_id, seq)`` and so ``timestamp``; in ``(timestamp, seq)``
    order they are adjacent, so a row whose predecessor has the same ``seq`` is a copy.
    This costs no extra exchange because the later ride windows reuse the same sort.
    """
    prev = F.lag("seq").over(ride_window())
    return samples.withColumn("__prev_seq", prev).filter(
        F.col("__prev_seq").isNull() | (F.col("__prev_seq") != F.col("seq"))).drop("__prev_seq")


def tag_samples(samples: DataFrame) -> DataFrame:
    """Add ``hour_of_day`` and ``date`` from the wall-clock timestamp (no zone conversion)."""
    require_columns(samples, REQUIRED_SAMPLE_COLUMNS, "samples")
    return samples.withColumns({
        "hour_of_day": F.hour("timestamp"),
        "date": F.to_date("timestamp"),
    })


def sample_geometry(samples: DataFrame, keep: Sequence[str] = (), span_seconds: int = spans.SPAN_SECONDS) -> DataFrame:
    """Per distinct sample: zero-filled odometer and altitude, their differences, slope, band and elapsed seconds.

    Repeated records are dropped first. The work runs per ride and time span (see
    ``velotrail.operators.spans``), with the previous sample and the ride's start
    carried across span boundaries.
    """
    require_columns(samples, REQUIRED_SAMPLE_COLUMNS, "samples")
    records = spans.distinct_records(samples, span_seconds).select(
        "activity_id", "seq", "timestamp", spans.SPAN, *keep,
        F.coalesce(F.col("distance"), F.lit(0.0)).alias("distance"),
        F.coalesce(F.col("altitude"), F.lit(0.0)).alias("altitude"),
    )
    linked = spans.with_previous(records, ["distance", "altitude"], ride_start="__ride_start")
    geom = linked.select(
        "activity_id", "seq", "timestamp", *keep, "distance", "altitude",
        F.coalesce(F.col("distance") - F.col("__prev_distance"), F.lit(0.0)).alias("distance_diff"),
        F.coalesce(F.col("altitude") - F.col("__prev_altitude"), F.lit(0.0)).alias("altitude_diff"),
        seconds_between(F.col("__ride_start"), F.col("timestamp")).alias("elapsed_seconds"),
    )
    geom = geom.withColumn("slope", slope_pct(F.col("altitude_diff"), F.col("distance_diff")))
    return geom.withColumn("slope_color", slope_band(F.col("slope")))


def band_sums(weight: str) -> list:
    """Seven conditional sums of ``weight`` by slope band, named ``__w_<band>``."""
    return [F.sum(F.when(F.col("slope_color") == b, F.col(weight)).otherwise(F.lit(0.0))).alias(f"__w_{b}")
            for b in SLOPE_BANDS]


def ride_day_totals(geometry: DataFrame, weight: str = "distance") -> DataFrame:
    """One row per ``(activity_id, date)``: distance, climbing, duration, start hour, temperature.

    Also carries the ride-wide band shares of ``weight`` (``distance`` is the
    odometer, ``distance_diff`` the step): band sums per day, then a window over the
    ride's days adds them up, which needs no join and no new exchange.
    """
    days = geometry.groupBy("activity_id", "athlete_id", F.to_date("timestamp").alias("date")).agg(
        F.max("distance").alias("distance_meters"),
        F.sum(positive_part(F.col("altitude_diff"))).alias("elevation_gain"),
        F.max("elapsed_seconds").alias("duration_seconds"),
        F.hour(F.min("timestamp")).alias("hour_of_day"),
        F.avg("temperature").alias("avg_temperature"),
        *band_sums(weight),
    )
    ride = Window.partitionBy("activity_id")
    ride_band = {b: F.sum(f"__w_{b}").over(ride) for b in SLOPE_BANDS}
    total = sum((F.col(f"__r_{b}") for b in SLOPE_BANDS[1:]), F.col(f"__r_{SLOPE_BANDS[0]}"))
    days = days.withColumns({f"__r_{b}": c for b, c in ride_band.items()})
    shares = {f"{b}_pct": F.try_divide(F.col(f"__r_{b}"), total) for b in SLOPE_BANDS}
    shares = {k: F.when(total != 0, v) for k, v in shares.items()}
    return days.withColumns(shares).drop(*[f"__w_{b}" for b in SLOPE_BANDS], *[f"__r_{b}" for b in SLOPE_BANDS])


SUMMARY_COLUMNS = (
    "athlete_id", "activity_id", "date", "distance_meters", "elevation_gain", "duration_seconds", "hour_of_day",
    "atl_start", "ctl_start", "watt_kg", "avg_temperature",
    *[f"{b}_pct" for b in SLOPE_BANDS],
)
_SUMMARY_REQUIRED = ("distance_meters", "elevation_gain", "duration_seconds", "hour_of_day", "atl_start",
                     "ctl_start", "watt_kg", "avg_temperature")


def summarize_rides(samples: DataFrame, wellness: DataFrame, weight: str = "distance") -> DataFrame:
    """The ride summary: one row per ride and day with its rider's starting load and terrain mix.

    ``samples`` are typed with NaN as NULL (repeats allowed); ``wellness`` is the
    prepared daily table. ``weight`` chooses the band-share weight: ``distance``
    (the odometer) or ``distance_diff`` (the step, as routes are measured).
    Rows with a missing measure or no starting load are dropped; shares may be NULL.
    The join to wellness happens after aggregation, on one row per ride and day.
    """
    require_columns(samples, REQUIRED_SAMPLE_COLUMNS, "samples")
    geometry = sample_geometry(samples, keep=("athlete_id", "temperature"))
    days = ride_day_totals(geometry, weight)
    context = wellness.select("athlete_id", "date", "atl_start", "ctl_start", "watt_kg")
    joined = days.join(context, ["athlete_id", "date"], "inner")
    kept = joined.na.drop("any", subset=list(_SUMMARY_REQUIRED))
    return kept.select(*SUMMARY_COLUMNS)


def ride_wellness_lookup(samples: DataFrame, wellness: DataFrame) -> DataFrame:
    """Per ride, a small map from each of its dates to that day's wellness context.

    Built from the distinct ride days (a partial aggregate over three columns), so
    attaching wellness to every sample later is a join on ``activity_id`` alone and
    shares the per-ride exchange instead of shuffling samples by ``(athlete_id, date)``.
    """
    days = samples.select("activity_id", "athlete_id", F.to_date("timestamp").alias("date")).distinct()
    ctx = days.join(wellness.select("athlete_id", "date", *WELLNESS_CONTEXT), ["athlete_id", "date"], "left")
    entry = F.struct(F.col("date"), F.struct(*WELLNESS_CONTEXT))
    return ctx.groupBy("activity_id").agg(F.map_from_entries(F.collect_list(entry)).alias("__wellness"))


def attach_wellness(samples: DataFrame, wellness: DataFrame, days_from: DataFrame | None = None) -> DataFrame:
    """Every sample with the wellness context of its athlete and date (NULLs where none).

    The join is on the exact date, not the latest earlier one. ``days_from`` is the
    table the ride days are read from (by default ``samples``); passing the raw scan
    keeps that small aggregate off the per-ride sort.
    """
    lookup = ride_wellness_lookup(samples if days_from is None else days_from, wellness)
    joined = samples.join(lookup, "activity_id", "left")
    ctx = F.try_element_at(F.col("__wellness"), F.to_date("timestamp"))
    return joined.withColumns({c: ctx[c] for c in WELLNESS_CONTEXT}).drop("__wellness")


def attach_wellness_by_span(samples: DataFrame, wellness: DataFrame,
                            span_seconds: int = spans.SPAN_SECONDS) -> DataFrame:
    """Distinct records, tagged with hour and date, with the wellness context of their athlete and date.

    The same rows as ``attach_wellness`` over ``tag_samples(drop_repeated_records(..))``,
    computed per ride and time span: the samples are shuffled once, on
    ``(activity_id, span)``, and the context reaches them through a small table with one
    map per span from ``(athlete_id, date)`` to that day's values, built from a partial
    aggregate of the scan. Samples of days without wellness get NULLs.
    """
    require_columns(samples, REQUIRED_SAMPLE_COLUMNS, "samples")
    records = tag_samples(spans.distinct_records(samples, span_seconds))
    days = samples.select("activity_id", spans.span_of(F.col("timestamp"), span_seconds).alias(spans.SPAN),
                          "athlete_id", F.to_date("timestamp").alias("date")).distinct()
    ctx = days.join(wellness.select("athlete_id", "date", *WELLNESS_CONTEXT), ["athlete_id", "date"], "left")
    entry = F.struct(F.struct("athlete_id", "date"), F.struct(*WELLNESS_CONTEXT))
    lookup = ctx.groupBy("activity_id", spans.SPAN).agg(F.map_from_entries(F.collect_list(entry)).alias("__wellness"))
    joined = records.join(lookup, ["activity_id", spans.SPAN], "left")
    found = F.try_element_at(F.col("__wellness"), F.struct("athlete_id", "date"))
    return joined.withColumns({c: found[c] for c in WELLNESS_CONTEXT}).drop("__wellness", spans.SPAN)


def ride_totals(geometry: DataFrame) -> DataFrame:
    """One row per ride: first sample time, length, duration and climbing."""
    return geometry.groupBy("activity_id", "athlete_id").agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("distance").alias("length"),
        F.max("elapsed_seconds").alias("duration"),
        F.sum(positive_part(F.col("altitude_diff"))).alias("gain"),
    )


def weekly_volume(geometry: DataFrame) -> DataFrame:
    """Per athlete and Monday-based week of each ride's first sample: rides, distance, duration, climbing."""
    rides = ride_totals(geometry).withColumn("week", F.trunc(F.to_date("first_timestamp"), "week"))
    return rides.groupBy("athlete_id", "week").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("length").alias("distance_meters"),
        F.sum("duration").alias("duration_seconds"),
        F.sum("gain").alias("elevation_gain"),
    )


def terrain_mix(geometry: DataFrame, keys: Sequence[str] = ("athlete_id",)) -> DataFrame:
    """Share of forward distance in each slope band; stops and odometer drops are left out."""
    moving = geometry.filter(F.col("distance_diff") > 0)
    sums = moving.groupBy(*keys).agg(F.sum("distance_diff").alias("total_meters"), *band_sums("distance_diff"))
    return sums.select(*keys, "total_meters",
                       *[(F.col(f"__w_{b}") / F.col("total_meters")).alias(f"{b}_pct") for b in SLOPE_BANDS])


def sample_counts(samples: DataFrame) -> DataFrame:
    """Per athlete: rides, rows (repeats included), distinct records and the time span.

    Counted per ride first (a partial aggregate), then per athlete, so the
    distinct count never needs an expand over the whole table.
    """
    per_ride = samples.groupBy("athlete_id", "activity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq").alias("records"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return per_ride.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("rows").alias("sample_rows"),
        F.sum("records").alias("distinct_samples"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
    )


def daily_activity_estimates(samples: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per calendar date: exact sample count and HyperLogLog++ estimates of distinct rides and athletes."""
    return samples.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.approx_count_distinct("activity_id", relative_error).alias("rides_est"),
        F.approx_count_distinct("athlete_id", relative_error).alias("athletes_est"),
    )


def fill_sensor_gaps(samples: DataFrame, columns: Sequence[str], span_seconds: int = spans.SPAN_SECONDS) -> DataFrame:
    """Distinct records with each sensor column forward- then back-filled within its ride.

    Values never cross rides. The fill runs per ride and time span, with the last
    known and first known values carried across span boundaries. Pass only the
    columns the result needs: the span table reads all of them.
    """
    records = spans.distinct_records(samples, span_seconds)
    return spans.fill_gaps(records, columns).drop(spans.SPAN)
