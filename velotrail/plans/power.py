"""Jobs that prepare power-model inputs: features, windows, ride splits, scaling and the power curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrail.constants import POWER_FEATURES, POWER_LABEL
from velotrail.ml import scale, split
from velotrail.operators import power, spans
from velotrail.plans.rides import prepared_wellness
from velotrail.plans.sql_parts import DISTINCT_SAMPLES_CTE, PREPARED_WELLNESS_CTE
from velotrail.session import shared_dir
from velotrail.sources.tables import read_samples, read_table

WINDOW_LENGTH = 37
MODEL_COLUMNS = (*POWER_FEATURES, POWER_LABEL)


def feature_rows(spark: SparkSession, base: str, gaps: str = "fill") -> DataFrame:
    """Power features of every unplanned recorded ride (not written), computed per ride and time span."""
    shared_dir(spark)
    events = read_table(spark, base, "calendar_events")
    samples = read_samples(spark, base)
    return power.power_features_by_span(samples, prepared_wellness(spark, base), events, gaps=gaps, tasks=spans.tasks_for(samples))


def spanned_feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """Carried-forward power features with their span column, checkpointed for per-span windows.

    The windows read the features twice (rows and per-span tails). A reliable
    checkpoint under ``spark.checkpoint.dir`` computes them once and keeps their
    ``(activity_id, span)`` partitioning, so the windows need no new exchange.
    """
    shared_dir(spark)
    samples = read_samples(spark, base)
    features = power.power_features_by_span(samples, prepared_wellness(spark, base), read_table(spark, base, "calendar_events"),
                                            keep_span=True, tasks=spans.tasks_for(samples))
    return features.checkpoint(eager=True)


def power_features(spark: SparkSession, base: str) -> DataFrame:
    """The eleven power features and the smoothed-power label per sample, gaps carried forward then back."""
    return feature_rows(spark, base, "fill")


def power_features_interpolated(spark: SparkSession, base: str) -> DataFrame:
    """The power features with gaps filled by linear interpolation within each ride."""
    return feature_rows(spark, base, "interpolate")


_BASE_FEATURES_CTE = f"""{DISTINCT_SAMPLES_CTE}, {PREPARED_WELLNESS_CTE},
unplanned AS (
  SELECT s.*, w.atl_start, w.ctl_start, w.watt_kg
  FROM distinct_samples s LEFT JOIN prepared_wellness w
    ON s.athlete_id = w.athlete_id AND CAST(s."timestamp" AS DATE) = w.date
  WHERE NOT EXISTS (SELECT 1 FROM calendar_events c WHERE c.paired_activity_id = s.activity_id)
),
diffs AS (
  SELECT activity_id, seq, "timestamp", grade, temperature, power, atl_start, ctl_start, watt_kg,
    distance AS distance_meters,
    altitude - lag(altitude) OVER w AS altitude_diff,
    distance - lag(distance) OVER w AS distance_diff,
    coalesce(grade - lag(grade) OVER w, 0.0) AS grade_diff
  FROM unplanned WINDOW w AS (PARTITION BY activity_id ORDER BY "timestamp", seq)
),
ascents AS (
  SELECT *, sum(CASE WHEN altitude_diff > 0 THEN altitude_diff ELSE 0.0 END) OVER (PARTITION BY activity_id
    ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ascent_meters
  FROM diffs
)"""

_FILLED = ("grade", "ascent_meters", "distance_meters", "atl_start", "ctl_start", "watt_kg", "temperature",
           "distance_diff", "grade_diff", "power")
_RIDE = 'PARTITION BY activity_id ORDER BY "timestamp", seq'


def _ffill_bfill(c: str) -> str:
    return (f"coalesce({c}, last_value({c} IGNORE NULLS) OVER ({_RIDE} ROWS BETWEEN UNBOUNDED PRECEDING AND "
            f"CURRENT ROW), first_value({c} IGNORE NULLS) OVER ({_RIDE} ROWS BETWEEN CURRENT ROW AND UNBOUNDED "
            f"FOLLOWING)) AS {c}")


def _interpolated(c: str) -> str:
    run = f"{_RIDE} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    rest = f"{_RIDE} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    pp = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER ({run})"
    pv = f"last_value({c} IGNORE NULLS) OVER ({run})"
    np_ = f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER ({rest})"
    nv = f"first_value({c} IGNORE NULLS) OVER ({rest})"
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {pv} IS NOT NULL AND {nv} IS NOT NULL "
            f"THEN {pv} + ({nv} - {pv}) * (pos - {pp}) / ({np_} - {pp}) WHEN {pv} IS NOT NULL THEN {pv} "
            f"ELSE {nv} END AS {c}")


def _features_sql(fill) -> str:
    feats = ", ".join(POWER_FEATURES)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_COLUMNS)
    return f"""WITH {_BASE_FEATURES_CTE},
positioned AS (
  SELECT *, CAST(row_number() OVER ({_RIDE}) AS DOUBLE) AS pos FROM ascents
),
gapless AS (
  SELECT activity_id, seq, "timestamp", {", ".join(fill(c) for c in _FILLED)} FROM positioned
),
smoothed AS (
  SELECT *,
    avg(power) OVER ({_RIDE} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS power_5s_avg,
    avg(grade) OVER ({_RIDE} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS grade_5s_avg,
    avg(grade) OVER ({_RIDE} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS grade_30s_avg
  FROM gapless
)
SELECT activity_id, seq, "timestamp", {feats}, power_5s_avg FROM smoothed WHERE {not_null}"""


POWER_FEATURES_SQL = _features_sql(_ffill_bfill)
POWER_FEATURES_INTERPOLATED_SQL = _features_sql(_interpolated)


def power_training_windows(spark: SparkSession, base: str, length: int = WINDOW_LENGTH) -> DataFrame:
    """Windows of the previous ``length`` samples' features, labelled with the next sample's smoothed power."""
    return spans.training_windows(spanned_feature_rows(spark, base), length, POWER_FEATURES, POWER_LABEL)


def inference_windows(spark: SparkSession, base: str, length: int = WINDOW_LENGTH) -> DataFrame:
    """Unlabelled windows of ``length`` samples ending at every sample."""
    return spans.inference_windows(spanned_feature_rows(spark, base), length, POWER_FEATURES)


def _windows_sql(training: bool, length: int = WINDOW_LENGTH) -> str:
    frame = (f"ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING" if training
             else f"ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW")
    label = ", power_5s_avg AS label" if training else ""
    return f"""WITH features AS ({POWER_FEATURES_SQL}),
windowed AS (
  SELECT activity_id, seq AS end_seq,
    list([{", ".join(POWER_FEATURES)}]) OVER ({_RIDE} {frame}) AS "window"{label}
  FROM features
)
SELECT * FROM windowed WHERE len("window") = {length}"""


POWER_TRAINING_WINDOWS_SQL = _windows_sql(True)
INFERENCE_WINDOWS_SQL = _windows_sql(False)


def split_power_rides(spark: SparkSession, base: str) -> DataFrame:
    """Whole rides of the power features assigned to train (70 %), validation (10 %) and test (20 %)."""
    return split.split_rides(power_features(spark, base))


def fit_feature_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Mean, population deviation, minimum and maximum of every power feature and the label."""
    return scale.fit_scaler(power_features(spark, base), MODEL_COLUMNS)


FIT_FEATURE_SCALER_SQL = f"""WITH features AS ({POWER_FEATURES_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS \"column\", avg({c}) AS mean, stddev_pop({c}) AS std, min({c}) AS min, "
                    f"max({c}) AS max FROM features" for c in MODEL_COLUMNS)}"""


def standardize_power_features(spark: SparkSession, base: str) -> DataFrame:
    """The power features and label standardised with statistics fitted on the same rows."""
    features = spanned_feature_rows(spark, base)
    stats = scale.stats_by_column(scale.fit_scaler(features, MODEL_COLUMNS))
    return scale.scale(features, stats, "standard").select("activity_id", "seq", *MODEL_COLUMNS)


STANDARDIZE_POWER_FEATURES_SQL = f"""WITH features AS ({POWER_FEATURES_SQL}),
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in MODEL_COLUMNS)} FROM features)
SELECT activity_id, seq,
  {", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in MODEL_COLUMNS)}
FROM features, stats"""


def power_curve(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete, the best mean power over 5 to 1200 consecutive samples in the last 90 days of cycling."""
    return power.power_curve(read_samples(spark, base), read_table(spark, base, "activity_listing"))


def _curve_sql() -> str:
    runs = "\n  UNION ALL ".join(
        f"""SELECT athlete_id, {d} AS duration_samples, max(s{d} / {d}.0) AS best_mean_power FROM (
    SELECT athlete_id, sum(power) OVER ({_RIDE} ROWS BETWEEN {d - 1} PRECEDING AND CURRENT ROW) AS s{d},
      count(power) OVER ({_RIDE} ROWS BETWEEN {d - 1} PRECEDING AND CURRENT ROW) AS c{d}
    FROM rides) WHERE c{d} = {d} GROUP BY athlete_id""" for d in power.CURVE_DURATIONS)
    return f"""WITH {DISTINCT_SAMPLES_CTE},
firsts AS (SELECT activity_id, CAST(min("timestamp") AS DATE) AS first_day FROM ride_samples GROUP BY activity_id),
eligible AS (
  SELECT activity_id FROM firsts WHERE first_day BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
    AND activity_id IN (SELECT activity_id FROM activity_listing WHERE type IN ('Ride', 'VirtualRide'))
),
rides AS (SELECT * FROM distinct_samples WHERE activity_id IN (SELECT activity_id FROM eligible))
SELECT athlete_id, CAST(duration_samples AS INTEGER) AS duration_samples, best_mean_power FROM (
  {runs}
) WHERE best_mean_power IS NOT NULL"""


POWER_CURVE_SQL = _curve_sql()

