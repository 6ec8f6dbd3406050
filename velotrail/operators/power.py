"""Power-model features and the best-mean-power curve.

``power_features_by_span`` computes the features per ride and time span, with what
each span needs from others carried through small per-span tables, and
``power_curve`` works in overlapping blocks of a ride's samples, so no task holds a
whole long ride. ``power_features`` gives the same features ride by ride in plain
windows partitioned by ``activity_id``, for rides that are known to be short.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrail.constants import POWER_FEATURES, POWER_LABEL
from velotrail.functions.terrain import positive_part
from velotrail.operators import spans
from velotrail.operators.quality import assert_finite
from velotrail.operators.rides import ride_window
from velotrail.operators.series import delta, filled, interpolate, rolling_mean, running
from velotrail.operators.selection import exclude_planned

FEATURE_COLUMNS = ("activity_id", "seq", "timestamp", *POWER_FEATURES, POWER_LABEL)
# Columns filled within each ride before the rolling means.
_FILLED = ("grade", "ascent_meters", "distance_meters", "atl_start", "ctl_start", "watt_kg", "temperature",
           "distance_diff", "grade_diff", "power")


def power_features(enriched: DataFrame, events: DataFrame | None = None, gaps: str = "fill") -> DataFrame:
    """The eleven model features and the smoothed-power label per sample of each unplanned ride.

    ``enriched`` holds one row per record with the day's wellness context. Differences
    come before gap filling and rolling means after it. ``gaps`` is ``fill`` (carry
    forward, then back) or ``interpolate`` (linear by position, then back-fill).
    Rows with any missing output are dropped; a NaN or infinity left after that
    fails the query.
    """
    rides = enriched if events is None else exclude_planned(enriched, events)
    w = ride_window()
    base = rides.select(
        "activity_id", "seq", "timestamp", "grade", "temperature", "power", "atl_start", "ctl_start", "watt_kg",
        F.col("distance").alias("distance_meters"),
        delta("altitude", w).alias("altitude_diff"),
        delta("distance", w).alias("distance_diff"),
        F.coalesce(delta("grade", w), F.lit(0.0)).alias("grade_diff"),
    )
    base = base.withColumn("ascent_meters", F.sum(
        F.when(F.col("altitude_diff") > 0, F.col("altitude_diff")).otherwise(F.lit(0.0))).over(running(w)))
    if gaps == "fill":
        gapless = base.select("activity_id", "seq", "timestamp", *[filled(c, w).alias(c) for c in _FILLED])
    elif gaps == "interpolate":
        gapless = interpolate(base.select("activity_id", "seq", "timestamp", *_FILLED), _FILLED,
                              ["activity_id"], ["timestamp", "seq"])
    else:
        raise ValueError(f"gaps must be 'fill' or 'interpolate', not {gaps!r}")
    smoothed = gapless.select(
        "*",
        rolling_mean("power", 5, w).alias(POWER_LABEL),
        rolling_mean("grade", 5, w).alias("grade_5s_avg"),
        rolling_mean("grade", 30, w).alias("grade_30s_avg"),
    )
    return _complete(smoothed.select(*FEATURE_COLUMNS))


_SPAN_INPUT = ("activity_id", "seq", "timestamp", "distance", "altitude", "grade", "temperature", "power")
_CONTEXT = ("atl_start", "ctl_start", "watt_kg")


def _span_context(samples: DataFrame, wellness: DataFrame, events: DataFrame | None, seconds: int, fill: bool) -> DataFrame:
    """Per ride and span: the rider's starting loads and watts per kilogram, with ``fill`` also where a day has none.

    Built from a partial aggregate of the sample scan (three columns), so it costs no
    exchange of the samples. A span lies within one day, so the day's wellness applies
    to all of it; filling by span order equals filling by sample order. Rides a
    calendar event claims are left out here, which drops their samples in the join.
    """
    keyed = samples.select("activity_id", "athlete_id", spans.span_of(F.col("timestamp"), seconds).alias(spans.SPAN),
                           F.to_date("timestamp").alias("date"))
    days = keyed.groupBy("activity_id", spans.SPAN).agg(F.min("athlete_id").alias("athlete_id"),
                                                       F.min("date").alias("date"))
    if events is not None:
        days = exclude_planned(days, events)
    ctx = days.join(wellness.select("athlete_id", "date", *_CONTEXT), ["athlete_id", "date"], "left")
    if not fill:
        return ctx.select("activity_id", spans.SPAN, *_CONTEXT)
    order = spans.spans_in_order()
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ctx.select("activity_id", spans.SPAN, *[
        F.coalesce(F.last(c, ignorenulls=True).over(before), F.first(c, ignorenulls=True).over(every)).alias(c)
        for c in _CONTEXT])


# Raw columns filled along the ride, and the rolling means over filled values: output -> (column, rows).
_SPAN_FILLED = ("grade", "distance", "temperature", "power")
_SPAN_MEANS = {POWER_LABEL: ("power", 5), "grade_5s_avg": ("grade", 5), "grade_30s_avg": ("grade", 30)}


def _span_rows(records: DataFrame) -> DataFrame:
    """First pass inside each span: local differences, climbing, forward fills and the tails of filled values."""
    w = spans.span_window()
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lagged = records.select(
        "*", F.row_number().over(w).alias("__p"),
        (F.col("altitude") - F.lag("altitude").over(w)).alias("__ad"),
        (F.col("distance") - F.lag("distance").over(w)).alias("__dd"),
        (F.col("grade") - F.lag("grade").over(w)).alias("__gd"))
    filled = lagged.select(
        "*", F.sum(positive_part(F.col("__ad"))).over(run).alias("__asc"),
        F.last("__dd", ignorenulls=True).over(run).alias("__ff_dd"),
        *[F.last(c, ignorenulls=True).over(run).alias(f"__ff_{c}") for c in _SPAN_FILLED])
    return filled.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("activity_id", spans.SPAN)))


def _span_tail(c: str, k: int) -> Column:
    """Aggregate: the span's last ``k - 1`` forward-filled values of ``c`` in order, NULLs kept."""
    last_rows = F.col("__p") > F.col("__n") - F.lit(k - 1)
    picked = F.collect_list(F.when(last_rows, F.struct(F.col("__p").alias("p"),
                                                       F.col(f"__ff_{c}").cast("double").alias("v"))))
    return F.transform(F.array_sort(picked), lambda x: F.struct(x["v"].alias("v")))


def _filled_with(fill: Column):
    """An element function for ``transform``: the element's ``v``, or ``fill`` where it is NULL."""
    return lambda x: F.struct(F.coalesce(x["v"], fill).alias("v"))


def _span_carries(rows: DataFrame, context: DataFrame) -> DataFrame:
    """Per ride and span, everything its rows need from earlier spans, from one aggregate of the first pass."""
    order = F.struct("timestamp", "seq")
    ends = F.struct("altitude", "distance", "grade")
    known = {c: F.when(F.col(c).isNotNull(), order) for c in (*_SPAN_FILLED, "__dd")}
    agg = rows.groupBy("activity_id", spans.SPAN).agg(
        F.max_by(spans.reading_all(ends, rows), order)["v"].alias("__last"),
        F.min_by(ends, order).alias("__first"),
        F.max_by("__asc", order).alias("__asc_local"),
        *[F.max_by(c, known[c]).alias(f"__lastnn_{c}") for c in known],
        *[F.min_by(c, known[c]).alias(f"__firstnn_{c}") for c in known],
        *[_span_tail(c, k).alias(f"__tail_{out}") for out, (c, k) in _SPAN_MEANS.items()])
    agg = agg.join(context, ["activity_id", spans.SPAN], "inner")
    ride = spans.spans_in_order()
    before = ride.rowsBetween(Window.unboundedPreceding, -1)
    every = ride.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("__last").over(ride)
    first_diffs = agg.select(
        "*", *[(F.col("__first")[c] - prev[c]).alias(f"__fd_{c}") for c in ("altitude", "distance", "grade")])
    # The span's first and last known step: its first row's step comes from the previous span.
    first_diffs = first_diffs.withColumns({
        "__span_asc": F.col("__asc_local") + positive_part(F.col("__fd_altitude")),
        "__firstnn_step": F.coalesce(F.col("__fd_distance"), F.col("__firstnn___dd")),
        "__lastnn_step": F.coalesce(F.col("__lastnn___dd"), F.col("__fd_distance"))})
    carried = first_diffs.select(
        "*", F.coalesce(F.sum("__span_asc").over(before), F.lit(0.0)).alias("__asc_carry"),
        *[F.last(f"__lastnn_{c}", ignorenulls=True).over(before).alias(f"__fwd_{c}")
          for c in (*_SPAN_FILLED, "step")],
        *[F.first(f"__firstnn_{c}", ignorenulls=True).over(every).alias(f"__back_{c}")
          for c in (*_SPAN_FILLED, "step")])
    # Leading gaps in a span's tail take the value carried into that span.
    tails = {}
    for out, (c, _) in _SPAN_MEANS.items():
        fill = F.coalesce(F.col(f"__fwd_{c}"), F.col(f"__back_{c}"))
        tails[f"__tail_{out}"] = F.transform(F.col(f"__tail_{out}"), _filled_with(fill))
    carried = carried.withColumns(tails)
    gathered = {}
    for out, (_, k) in _SPAN_MEANS.items():
        gathered[f"__carry_{out}"] = F.flatten(F.collect_list(f"__tail_{out}").over(ride.rowsBetween(-(k - 1), -1)))
    keep = ["__fd_altitude", "__fd_distance", "__fd_grade", "__asc_carry", *_CONTEXT,
            *[f"__fwd_{c}" for c in (*_SPAN_FILLED, "step")], *[f"__back_{c}" for c in (*_SPAN_FILLED, "step")]]
    return carried.select("activity_id", spans.SPAN, *keep, *[v.alias(n) for n, v in gathered.items()])


def power_features_by_span(samples: DataFrame, wellness: DataFrame, events: DataFrame | None = None,
                           span_seconds: int = spans.SPAN_SECONDS, keep_span: bool = False, gaps: str = "fill",
                           tasks: int | None = None) -> DataFrame:
    """The same rows as ``power_features``, computed per ride and time span.

    ``samples`` are typed with NaN as NULL (repeats allowed); ``wellness`` is the
    prepared daily table. The samples are shuffled once, on ``(activity_id, span)``.
    A first window pass inside each span computes local differences, climbing,
    forward fills and the tails of filled values; one aggregate of it per span, with
    windows over the span table, gives what each span needs from earlier ones
    (previous sample, climbing so far, last and first known values, the last values
    for the rolling means, the day's context). One join brings that back and a second
    window pass computes the rolling means. No task holds more than one span of one
    ride. Each ride is taken to belong to one athlete. ``span_seconds`` must divide a
    day. With ``keep_span`` the span column stays, so later per-span windows
    (``spans.training_windows``) need no new exchange. ``tasks`` (see ``spans.tasks_for``)
    keeps the memory of a task the same however many samples there are.

    With ``gaps="interpolate"`` the filled rows are checkpointed once under
    ``spark.checkpoint.dir``: the rolling means need the ends of earlier spans with their
    gaps filled, and those may depend on later spans.
    """
    if gaps not in ("fill", "interpolate"):
        raise ValueError(f"gaps must be 'fill' or 'interpolate', not {gaps!r}")
    if 86400 % span_seconds:
        raise ValueError("span_seconds must divide 86400 so that a span lies within one day")
    records = spans.distinct_records(samples.select(*_SPAN_INPUT), span_seconds, tasks)
    rows = _span_rows(records)
    carries = _span_carries(rows, _span_context(samples, wellness, events, span_seconds, fill=gaps == "fill"))
    joined = rows.join(carries, ["activity_id", spans.SPAN], "inner")
    first = F.col("__p") == 1
    step = F.when(first, F.col("__fd_distance")).otherwise(F.col("__dd"))
    columns = [*FEATURE_COLUMNS, spans.SPAN] if keep_span else list(FEATURE_COLUMNS)
    if gaps == "interpolate":
        gappy = joined.select(
            "activity_id", "seq", "timestamp", spans.SPAN, "grade", "temperature", "power", *_CONTEXT, F.col("distance").alias("distance_meters"),
            step.alias("distance_diff"), F.coalesce(F.when(first, F.col("__fd_grade")).otherwise(F.col("__gd")), F.lit(0.0)).alias("grade_diff"),
            (F.col("__asc_carry") + positive_part(F.col("__fd_altitude")) + F.col("__asc")).alias("ascent_meters"))
        filled_rows = spans.interpolate(gappy, [c for c in _FILLED if c not in ("ascent_meters", "grade_diff")]).checkpoint(eager=True)
        return _complete(spans.rolling_means(filled_rows, _SPAN_MEANS).select(*columns))
    values = {
        "ascent_meters": F.col("__asc_carry") + positive_part(F.col("__fd_altitude")) + F.col("__asc"),
        "distance_diff": F.coalesce(step, F.col("__ff_dd"), F.col("__fd_distance"), F.col("__fwd_step"),
                                    F.col("__back_step")),
        "grade_diff": F.coalesce(F.when(first, F.col("__fd_grade")).otherwise(F.col("__gd")), F.lit(0.0)),
        **{c: F.coalesce(F.col(c), F.col(f"__ff_{c}"), F.col(f"__fwd_{c}"), F.col(f"__back_{c}"))
           for c in _SPAN_FILLED},
    }
    gapless = joined.withColumns(values).withColumnRenamed("distance", "distance_meters")
    w = spans.span_window()
    means = {}
    for out, (c, k) in _SPAN_MEANS.items():
        frame = w.rowsBetween(-(k - 1), Window.currentRow)
        total = F.coalesce(F.sum(c).over(frame), F.lit(0.0))
        count = F.count(c).over(frame)
        t_sum, t_cnt = spans.tail_sum_count(
            F.coalesce(F.col(f"__carry_{out}"), F.array().cast("array<struct<v:double>>")), F.lit(k) - F.col("__p"))
        means[out] = F.when(count + t_cnt > 0, (total + t_sum) / (count + t_cnt))
    return _complete(gapless.withColumns(means).select(*columns))


def _complete(features: DataFrame) -> DataFrame:
    """Rows with every feature and the label; a NaN or infinity among them fails the query."""
    complete = features.na.drop("any", subset=[*POWER_FEATURES, POWER_LABEL])
    return assert_finite(complete, [*POWER_FEATURES, POWER_LABEL], "power features")


CURVE_DURATIONS = (5, 30, 60, 300, 1200)
CYCLING_TYPES = ("Ride", "VirtualRide")
CURVE_BLOCK = 20_000


def eligible_rides(samples: DataFrame, listing: DataFrame, newest: _dt.date, days: int,
                   types: Sequence[str]) -> DataFrame:
    """Rides of the given listing types whose first sample falls in the ``days`` ending on ``newest``."""
    start = newest - _dt.timedelta(days=days - 1)
    firsts = samples.groupBy("activity_id").agg(F.to_date(F.min("timestamp")).alias("__first_day"))
    in_window = firsts.filter(F.col("__first_day").between(F.lit(start), F.lit(newest))).select("activity_id")
    typed = listing.filter(F.col("type").isin(*types)).select("activity_id").distinct()
    return in_window.join(typed, "activity_id", "left_semi")


def power_curve(samples: DataFrame, listing: DataFrame, newest: _dt.date | str = "2024-12-31", days: int = 90,
                durations: Sequence[int] = CURVE_DURATIONS, types: Sequence[str] = CYCLING_TYPES,
                span_seconds: int = spans.SPAN_SECONDS, block: int = CURVE_BLOCK) -> DataFrame:
    """Per athlete and run length ``d``: the best mean power over ``d`` consecutive samples with power.

    Samples are numbered along their ride and dealt into blocks of ``block`` samples. A block
    also gets the last samples of the one before, as many as the longest run reaches back, so
    every run lies within a block and a long ride is many tasks. Sums over a run come from
    running sums minus those ``d`` rows back, so the cost per sample does not grow with ``d``.
    A run is full when all ``d`` samples carry power; runs never span rides.
    """
    if isinstance(newest, str):
        newest = _dt.date.fromisoformat(newest)
    rides = samples.join(eligible_rides(samples, listing, newest, days, types), "activity_id", "left_semi")
    records = spans.distinct_records(rides.select("activity_id", "athlete_id", "timestamp", "seq", "power"), span_seconds)
    placed = spans.with_position(records, "__at").select("activity_id", "athlete_id", "power", "__at")
    reach = max(durations) - 1
    block = max(block, reach)
    own = F.floor(F.col("__at") / block)
    blocks = F.when(F.col("__at") % block >= block - reach, F.array(own, own + 1)).otherwise(F.array(own))
    w = Window.partitionBy("activity_id", "__block").orderBy("__at")
    summed = placed.withColumn("__block", F.explode(blocks)).select(
        "activity_id", "__block", "athlete_id", "__at", F.row_number().over(w).alias("__n"),
        F.sum(F.coalesce(F.col("power"), F.lit(0.0))).over(running(w)).alias("__psum"), F.count("power").over(running(w)).alias("__pcount"))
    lagged = summed.select(
        "athlete_id", "__n", "__psum", "__pcount",
        *[F.coalesce(F.lag("__psum", d).over(w), F.lit(0.0)).alias(f"__ps{d}") for d in durations],
        *[F.coalesce(F.lag("__pcount", d).over(w), F.lit(0)).alias(f"__pc{d}") for d in durations],
    )
    best = lagged.groupBy("athlete_id").agg(*[
        F.max(F.when((F.col("__n") >= d) & (F.col("__pcount") - F.col(f"__pc{d}") == d),
                     (F.col("__psum") - F.col(f"__ps{d}")) / F.lit(float(d)))).alias(f"__best{d}")
        for d in durations])
    rows = F.array(*[F.struct(F.lit(d).alias("duration_samples"), F.col(f"__best{d}").alias("best_mean_power"))
                     for d in durations])
    return best.select("athlete_id", F.inline(rows)).filter(F.col("best_mean_power").isNotNull())
