"""Per-ride series work split into time spans, so one very long ride is spread over many tasks.

A window partitioned by the ride alone puts every sample of a ride in one task,
however large the ride is. Here each sample is also keyed by its span, the
fixed wall-clock interval (an hour by default) its timestamp falls in, and the
windows run per ``(ride, span)``. A span is a range of timestamps, so in
``(timestamp, seq)`` order every row of an earlier span precedes every row of a
later one. What a row needs from before its span (the previous sample, the
ride's first timestamp, the last non-null reading) is carried in from a small
table with one row per ``(ride, span)``; that table is aggregated from the same
exchange and joined back on ``(ride, span)``, so the samples cross the network
once and no task holds more than one span of one ride.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from velotrail.functions.timeparts import micros_since_epoch

SPAN = "__span"
SPAN_SECONDS = 3600
SAMPLES_PER_TASK = 50_000
RIDE = "activity_id"


def span_of(ts: Column, seconds: int = SPAN_SECONDS) -> Column:
    """Index of the ``seconds``-long interval ``ts`` falls in (exact integer arithmetic)."""
    micros = micros_since_epoch(ts)
    width = F.lit(int(seconds) * 1_000_000)
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def with_span(df: DataFrame, seconds: int = SPAN_SECONDS) -> DataFrame:
    return df.withColumn(SPAN, span_of(F.col("timestamp"), seconds))


def span_window() -> WindowSpec:
    """Samples of one span of one ride in ``(timestamp, seq)`` order."""
    return Window.partitionBy(RIDE, SPAN).orderBy("timestamp", "seq")


def spans_in_order() -> WindowSpec:
    """The span table of one ride in span order."""
    return Window.partitionBy(RIDE).orderBy(SPAN)


def _before(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def _all(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def tasks_for(samples: DataFrame) -> int | None:
    """How many tasks keep each near ``SAMPLES_PER_TASK`` samples; None for few samples, which the session may deal out as it likes."""
    tasks = -(-samples.count() // SAMPLES_PER_TASK)
    return tasks if tasks > samples.sparkSession.sparkContext.defaultParallelism else None


def distinct_records(samples: DataFrame, seconds: int = SPAN_SECONDS, tasks: int | None = None) -> DataFrame:
    """Samples with their span, one row per ``(activity_id, seq)``; dealt over ``tasks`` tasks if given.

    Copies of a record share its timestamp, so they fall in the same span and are
    adjacent in span order; a row whose predecessor has the same ``seq`` is a copy.
    """
    prev = F.lag("seq").over(span_window())
    spanned = with_span(samples, seconds).filter(F.col(RIDE).isNotNull() & F.col(SPAN).isNotNull())
    if tasks:
        spanned = spanned.repartition(tasks, RIDE, SPAN)
    return (spanned.withColumn("__prev_seq", prev)
            .filter(F.col("__prev_seq").isNull() | (F.col("__prev_seq") != F.col("seq")))
            .drop("__prev_seq"))


def _order_key() -> Column:
    return F.struct("timestamp", "seq")


def reading_all(value: Column, records: DataFrame) -> Column:
    """``value`` in a struct that also reads every column of ``records``; take field ``v`` after aggregating.

    The span table is aggregated from the same windowed rows it is joined back to.
    If it read fewer columns, column pruning would give its branch a narrower scan
    and Spark could not reuse the exchange, shuffling the samples twice.
    """
    return F.struct(value.alias("v"), F.struct(*[F.col(c) for c in records.columns]).alias("all"))


def with_previous(records: DataFrame, columns: Sequence[str], ride_start: str | None = None) -> DataFrame:
    """Adds ``__prev_<c>``: each column's value on the ride's previous sample (NULL on the first).

    ``records`` carry their span (see ``distinct_records``). With ``ride_start``,
    also adds that column holding the ride's first timestamp.
    """
    w = span_window()
    prev = F.struct(*[F.col(c) for c in columns])
    local = records.withColumn("__prev_local", F.lag(prev).over(w))
    spans = local.groupBy(RIDE, SPAN).agg(
        F.max_by(reading_all(prev, records), _order_key())["v"].alias("__last"),
        F.min("timestamp").alias("__first_ts"))
    carried = [F.lag("__last").over(spans_in_order()).alias("__carry")]
    if ride_start:
        carried.append(F.min("__first_ts").over(Window.partitionBy(RIDE)).alias(ride_start))
    carries = spans.select(RIDE, SPAN, *carried)
    joined = local.join(carries, [RIDE, SPAN], "left")
    # The first row of a span has no local predecessor and takes the previous span's last row.
    first_in_span = F.col("__prev_local").isNull()
    out = joined.withColumns({f"__prev_{c}": F.when(first_in_span, F.col("__carry")[c])
                              .otherwise(F.col("__prev_local")[c]) for c in columns})
    return out.drop("__prev_local", "__carry")


def fill_gaps(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column takes its own value, else the ride's nearest earlier non-null, else its first non-null.

    ``records`` carry their span (see ``distinct_records``).
    """
    w = span_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = records.withColumns({f"__ff_{c}": F.last(c, ignorenulls=True).over(running) for c in columns})
    known = {c: F.when(F.col(c).isNotNull(), _order_key()) for c in columns}
    spans = local.groupBy(RIDE, SPAN).agg(
        *[F.max_by(reading_all(F.col(c), records), known[c])["v"].alias(f"__last_{c}") for c in columns[:1]],
        *[F.max_by(c, known[c]).alias(f"__last_{c}") for c in columns[1:]],
        *[F.min_by(c, known[c]).alias(f"__first_{c}") for c in columns])
    order = spans_in_order()
    carries = spans.select(
        RIDE, SPAN,
        *[F.last(f"__last_{c}", ignorenulls=True).over(_before(order)).alias(f"__fwd_{c}") for c in columns],
        *[F.first(f"__first_{c}", ignorenulls=True).over(_all(order)).alias(f"__back_{c}") for c in columns])
    joined = local.join(carries, [RIDE, SPAN], "left")
    fills = {c: F.coalesce(F.col(c), F.col(f"__ff_{c}"), F.col(f"__fwd_{c}"), F.col(f"__back_{c}"))
             for c in columns}
    helpers = [f"__{k}_{c}" for c in columns for k in ("ff", "fwd", "back")]
    return joined.withColumns(fills).drop(*helpers)


def _span_counts(records: DataFrame) -> DataFrame:
    """Per ride and span: how many samples its earlier spans hold (``__offset``)."""
    sizes = records.groupBy(RIDE, SPAN).agg(F.count(reading_all(F.lit(1), records)).alias("__n"))
    return sizes.select(RIDE, SPAN, F.coalesce(F.sum("__n").over(_before(spans_in_order())), F.lit(0)).alias("__offset"))


def with_position(records: DataFrame, out: str) -> DataFrame:
    """Adds each sample's position in its ride, from 0. ``records`` carry their span (see ``distinct_records``)."""
    local = records.withColumn(out, F.row_number().over(span_window()) - 1)
    joined = local.join(_span_counts(records), [RIDE, SPAN])
    return joined.withColumn(out, F.col(out) + F.col("__offset")).drop("__offset")


def interpolate(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each gap in ``columns`` filled linearly, by sample position, between the ride's nearest known values.

    Gaps at either end of a ride take the nearest known value. The same values as
    ``series.interpolate`` over rides: a gap that reaches across spans finds its last known
    point carried forward from earlier spans, and its next one carried back from later spans.
    ``records`` carry their span.
    """
    forward = span_window()
    backward = Window.partitionBy(RIDE, SPAN).orderBy(F.desc("timestamp"), F.desc("seq"))
    placed = records.withColumn("__pos", F.row_number().over(forward).cast("double"))

    def point(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.col("__pos").alias("p"), F.col(c).cast("double").alias("v")))

    def moved(known: Column, by: Column) -> Column:
        return F.when(known.isNotNull(), F.struct((known["p"] + by).alias("p"), known["v"].alias("v")))

    local = placed.withColumns({
        **{f"__prev_{c}": F.last(point(c), ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, 0)) for c in columns},
        **{f"__next_{c}": F.last(point(c), ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, 0)) for c in columns}})
    ends = placed.groupBy(RIDE, SPAN).agg(
        F.count(reading_all(F.lit(1), records)).alias("__n"),
        *[end(point(c)).alias(f"__{name}_{c}") for c in columns for name, end in (("first", F.min), ("last", F.max))])
    order = spans_in_order()
    ends = ends.withColumn("__offset", F.coalesce(F.sum("__n").over(_before(order)), F.lit(0)))
    ends = ends.withColumns({f"__{end}_{c}": moved(F.col(f"__{end}_{c}"), F.col("__offset")) for c in columns for end in ("first", "last")})
    later = _before(Window.partitionBy(RIDE).orderBy(F.desc(SPAN)))
    carries = ends.select(
        RIDE, SPAN, "__offset", *[F.last(f"__last_{c}", ignorenulls=True).over(_before(order)).alias(f"__fwd_{c}") for c in columns],
        *[F.last(f"__first_{c}", ignorenulls=True).over(later).alias(f"__back_{c}") for c in columns])
    joined = local.join(carries, [RIDE, SPAN])
    pos, values = F.col("__pos") + F.col("__offset"), {}
    for c in columns:
        prev = F.coalesce(moved(F.col(f"__prev_{c}"), F.col("__offset")), F.col(f"__fwd_{c}"))
        after = F.coalesce(moved(F.col(f"__next_{c}"), F.col("__offset")), F.col(f"__back_{c}"))
        between = prev["v"] + (after["v"] - prev["v"]) * (pos - prev["p"]) / (after["p"] - prev["p"])
        values[c] = F.coalesce(F.col(c).cast("double"), F.when(prev.isNotNull() & after.isNotNull(), between), prev["v"], after["v"])
    return joined.select(*[values[c].alias(c) if c in values else F.col(c) for c in records.columns])


def rolling_means(records: DataFrame, means: dict[str, tuple[str, int]]) -> DataFrame:
    """Adds ``{out: (column, rows)}``: the mean over a sample and up to ``rows - 1`` before it in its ride.

    ``records`` carry their span and are read twice (rows and the ends of spans); pass a
    checkpointed or written table when they are expensive to compute.
    """
    w = span_window()
    placed = records.withColumns({"__p": F.row_number().over(w), "__n": F.count(F.lit(1)).over(Window.partitionBy(RIDE, SPAN))})

    def tail(c: str, rows: int) -> Column:
        kept = F.col("__p") > F.col("__n") - F.lit(rows - 1)
        return F.transform(F.array_sort(F.collect_list(F.when(kept, F.struct("__p", F.col(c).alias("v"))))), lambda x: F.struct(x["v"].alias("v")))

    tails = placed.groupBy(RIDE, SPAN).agg(*[tail(c, rows).alias(out) for out, (c, rows) in means.items()])
    carries = tails.select(RIDE, SPAN, *[
        F.flatten(F.collect_list(out).over(spans_in_order().rowsBetween(-(rows - 1), -1))).alias(f"__carry_{out}") for out, (_, rows) in means.items()])
    found = {}
    for out, (c, rows) in means.items():
        frame = w.rowsBetween(-(rows - 1), Window.currentRow)
        before, known = tail_sum_count(F.col(f"__carry_{out}"), F.lit(rows) - F.col("__p"))
        found[out] = F.try_divide(F.coalesce(F.sum(c).over(frame), F.lit(0.0)) + before, (F.count(c).over(frame) + known).cast("double"))
    return placed.join(carries, [RIDE, SPAN]).withColumns(found).select(*records.columns, *means)


def tail_sum_count(tail: Column, take: Column) -> tuple[Column, Column]:
    """Sum and count of the non-null ``v`` fields among the last ``take`` elements of ``tail``."""
    start = F.greatest(F.size(tail) - take + F.lit(1), F.lit(1))
    part = F.slice(tail, start, F.greatest(take, F.lit(0)))
    total = F.aggregate(part, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["v"].cast("double"), F.lit(0.0)))
    count = F.aggregate(part, F.lit(0), lambda acc, x: acc + F.when(x["v"].isNull(), 0).otherwise(1))
    return total, count


def trailing_arrays(records: DataFrame, value: Column, first: int, last: int, out: str) -> DataFrame:
    """Adds ``out``: ``value`` over the ride's samples ``first .. last`` relative to each one, in order.

    ``last`` is 0 or -1 and ``first <= last``. Near the start of a ride the array is shorter.
    ``records`` are read twice (rows and span tails); pass a checkpointed or written
    table when they are expensive to compute.
    One window per span collects ``first .. 0``; the samples before the span come from
    the last ``-first`` values of earlier spans, kept per span and gathered over up to
    ``-first`` preceding spans (each holds at least one sample).
    """
    if not (last in (0, -1) and first <= last):
        raise ValueError("trailing arrays need last in (0, -1) and first <= last")
    keep = -first
    w = span_window()
    if keep == 0:
        return records.withColumn(out, F.array(value))
    positioned = records.withColumns({
        "__ta_pos": F.row_number().over(w),
        "__ta_n": F.count(F.lit(1)).over(Window.partitionBy(RIDE, SPAN)),
    })
    local = positioned.withColumn("__ta_all", F.collect_list(value).over(w.rowsBetween(first, Window.currentRow)))
    # The span table needs only each span's last ``keep`` values, not a window array per row.
    last_rows = F.col("__ta_pos") > F.col("__ta_n") - F.lit(keep)
    picked = F.array_sort(F.collect_list(F.when(last_rows, F.struct(F.col("__ta_pos").alias("p"),
                                                                    value.alias("v")))))
    spans = positioned.groupBy(RIDE, SPAN).agg(F.transform(picked, lambda x: x["v"]).alias("__ta_tail"))
    gathered = F.flatten(F.collect_list("__ta_tail").over(spans_in_order().rowsBetween(-keep, -1)))
    carries = spans.select(RIDE, SPAN, gathered.alias("__ta_carry"))
    joined = local.join(carries, [RIDE, SPAN], "left")
    carry = F.col("__ta_carry")
    size = F.coalesce(F.size(carry), F.lit(0))
    # Positions are 1-based within the span; position q <= 0 is element size + q of the carry.
    start = F.col("__ta_pos") + F.lit(first)
    end = F.least(F.col("__ta_pos") + F.lit(last), F.lit(0))
    lo = F.greatest(size + start, F.lit(1))
    length = size + end - lo + F.lit(1)
    before = F.when((start <= 0) & (length > 0), F.slice(carry, lo, length))
    inside = F.col("__ta_all") if last == 0 else F.slice(F.col("__ta_all"), 1, F.size("__ta_all") - 1)
    result = F.when(before.isNull(), inside).otherwise(F.concat(before, inside))
    return joined.withColumn(out, result).drop("__ta_pos", "__ta_n", "__ta_all", "__ta_carry")


def training_windows(df: DataFrame, length: int, features: Sequence[str], label: str,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Sample ``i`` (``i >= length`` in its ride) with the features of samples ``i-length .. i-1`` and its label.

    The same rows as ``series.training_windows`` over rides, computed per ride and span;
    ``df`` carries its span column.
    """
    row = F.array(*[F.col(f).cast("double") for f in features])
    out = trailing_arrays(df, row, -length, -1, "window")
    return out.filter(F.size("window") == length).select(
        F.col(RIDE), F.col("seq").alias("end_seq"), "window", F.col(label).cast("double").alias("label"),
        *[F.col(k) for k in keep])


def inference_windows(df: DataFrame, length: int, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Sample ``i`` (``i >= length - 1`` in its ride) with the features of samples ``i-length+1 .. i``.

    The same rows as ``series.inference_windows`` over rides, computed per ride and span;
    ``df`` carries its span column.
    """
    row = F.array(*[F.col(f).cast("double") for f in features])
    out = trailing_arrays(df, row, -(length - 1), 0, "window")
    return out.filter(F.size("window") == length).select(
        F.col(RIDE), F.col("seq").alias("end_seq"), *[F.col(k) for k in keep], "window")
