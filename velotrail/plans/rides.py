"""Jobs over the recorded ride samples: tagging, geometry, summaries, counts and fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from velotrail.constants import REQUIRED_SAMPLE_COLUMNS, SENSOR_COLUMNS, WELLNESS_CONTEXT
from velotrail.operators import quality, rides
from velotrail.operators.wellness import prepare_wellness
from velotrail.plans.sql_parts import (BANDS, DISTINCT_SAMPLES_CTE, PREPARED_WELLNESS_CTE, SAMPLE_GEOMETRY_CTE,
                                       ride_summary_sql)
from velotrail.session import new_run_dir
from velotrail.sources.files import read_csv_table, write_csv_table, write_parquet
from velotrail.sources.tables import conform_samples, distinct_records, read_samples, read_table, require_columns

SENSORS = tuple(n for n, _ in SENSOR_COLUMNS)
SAMPLE_COLUMNS = ("activity_id", "athlete_id", "seq", "timestamp", *SENSORS)


def prepared_wellness(spark: SparkSession, base: str) -> DataFrame:
    return prepare_wellness(read_table(spark, base, "wellness_records"))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("date", "yyyy-MM"))


def _read_back_months(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType([*schema.fields, StructField("month", StringType())])
    return spark.read.schema(full).parquet(path).drop("month")


# --- tag_samples -----------------------------------------------------------------------------------------------

def tag_samples(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sample records with hour of day and date, exported as Parquet partitioned by month."""
    raw = read_table(spark, base, "ride_samples")
    require_columns(raw, REQUIRED_SAMPLE_COLUMNS, "ride_samples")
    tagged = rides.tag_samples(distinct_records(conform_samples(raw)))
    out = new_run_dir(spark, "tag_samples")
    write_parquet(_with_month(tagged), out, partition_by=("month",))
    return _read_back_months(spark, out, tagged.schema)


TAG_SAMPLES_SQL = f"""WITH {DISTINCT_SAMPLES_CTE}
SELECT *, CAST(hour("timestamp") AS INTEGER) AS hour_of_day, CAST("timestamp" AS DATE) AS date
FROM distinct_samples"""


# --- ride_sample_geometry --------------------------------------------------------------------------------------

def ride_sample_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct sample: step, climb, slope, slope band and elapsed seconds within its ride."""
    geom = rides.sample_geometry(read_samples(spark, base))
    return geom.select("activity_id", "seq", "timestamp", "elapsed_seconds", "distance", "distance_diff",
                       "altitude", "altitude_diff", "slope", "slope_color")


RIDE_SAMPLE_GEOMETRY_SQL = f"""WITH {SAMPLE_GEOMETRY_CTE}
SELECT activity_id, seq, "timestamp", elapsed_seconds, distance, distance_diff, altitude, altitude_diff, slope,
  slope_color
FROM sample_geometry"""


# --- prepare_wellness / latest_wellness ------------------------------------------------------------------------

def prepare_wellness_job(spark: SparkSession, base: str) -> DataFrame:
    """The per-athlete daily wellness table."""
    return prepared_wellness(spark, base)


PREPARE_WELLNESS_SQL = f"""WITH {PREPARED_WELLNESS_CTE}
SELECT athlete_id, date, ctl_start, atl_start, atl, ctl, watt_kg, weight, eftp FROM prepared_wellness"""


def latest_wellness_job(spark: SparkSession, base: str) -> DataFrame:
    """Each athlete's most recent prepared wellness row."""
    from velotrail.operators.wellness import latest_wellness
    return latest_wellness(prepared_wellness(spark, base)).select(
        "athlete_id", "date", "ctl_start", "atl_start", "atl", "ctl", "watt_kg", "weight", "eftp")


LATEST_WELLNESS_SQL = f"""WITH {PREPARED_WELLNESS_CTE}
SELECT athlete_id, date, ctl_start, atl_start, atl, ctl, watt_kg, weight, eftp FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC) AS recency FROM prepared_wellness
) WHERE recency = 1"""


# --- summaries -------------------------------------------------------------------------------------------------

def ride_summary(spark: SparkSession, base: str, weight: str = "distance") -> DataFrame:
    """The ride summary from recorded samples and prepared wellness (not written)."""
    raw = read_table(spark, base, "ride_samples")
    require_columns(raw, REQUIRED_SAMPLE_COLUMNS, "ride_samples")
    return rides.summarize_rides(conform_samples(raw), prepared_wellness(spark, base), weight=weight)


def summarize_rides(spark: SparkSession, base: str) -> DataFrame:
    """Flagship ride summary, odometer-weighted band shares, exported as headed CSV and read back."""
    summary = ride_summary(spark, base, weight="distance")
    out = new_run_dir(spark, "summarize_rides")
    write_csv_table(summary, out)
    return read_csv_table(spark, out, summary.schema)


SUMMARIZE_RIDES_SQL = ride_summary_sql("distance")


def summarize_rides_step_weighted(spark: SparkSession, base: str) -> DataFrame:
    """Ride summary with band shares weighted by the step (distance travelled per sample)."""
    return ride_summary(spark, base, weight="distance_diff")


SUMMARIZE_RIDES_STEP_WEIGHTED_SQL = ride_summary_sql("distance_diff")


# --- enrich_samples --------------------------------------------------------------------------------------------

def enriched_samples(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tagged records with their day's wellness context (not written)."""
    raw = read_samples(spark, base)
    records = rides.tag_samples(rides.drop_repeated_records(raw))
    return rides.attach_wellness(records, prepared_wellness(spark, base), days_from=raw)


def enrich_samples(spark: SparkSession, base: str) -> DataFrame:
    """Enriched samples exported as Parquet partitioned by month, sorted by ride, time and seq.

    Computed per ride and time span, so no task holds a whole long ride.
    """
    enriched = rides.attach_wellness_by_span(read_samples(spark, base), prepared_wellness(spark, base)).select(
        *SAMPLE_COLUMNS, "hour_of_day", "date", *WELLNESS_CONTEXT)
    out = new_run_dir(spark, "enrich_samples")
    write_parquet(_with_month(enriched), out, partition_by=("month",),
                  sort_within=("activity_id", "timestamp", "seq"))
    return _read_back_months(spark, out, enriched.schema)


ENRICH_SAMPLES_SQL = f"""WITH {DISTINCT_SAMPLES_CTE}, {PREPARED_WELLNESS_CTE}
SELECT s.*, CAST(hour(s."timestamp") AS INTEGER) AS hour_of_day, CAST(s."timestamp" AS DATE) AS date,
  w.ctl_start, w.atl_start, w.atl, w.ctl, w.watt_kg, w.weight, w.eftp
FROM distinct_samples s LEFT JOIN prepared_wellness w
  ON s.athlete_id = w.athlete_id AND CAST(s."timestamp" AS DATE) = w.date"""


# --- counts and volumes ----------------------------------------------------------------------------------------

def activity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete: rides, sample rows, distinct records and the recorded time span."""
    return rides.sample_counts(read_table(spark, base, "ride_samples"))


ACTIVITY_COUNTS_SQL = """SELECT athlete_id, count(DISTINCT activity_id) AS rides, count(*) AS sample_rows,
  count(DISTINCT (activity_id, seq)) AS distinct_samples, min("timestamp") AS first_timestamp,
  max("timestamp") AS last_timestamp
FROM ride_samples GROUP BY athlete_id"""


def approx_daily_activity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per day: exact sample rows and approximate distinct rides and athletes."""
    return rides.daily_activity_estimates(read_table(spark, base, "ride_samples"))


def athlete_weekly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete and week: rides, distance, duration and climbing, each ride in its first sample's week."""
    return rides.weekly_volume(rides.sample_geometry(read_samples(spark, base), keep=("athlete_id",)))


ATHLETE_WEEKLY_VOLUME_SQL = f"""WITH {SAMPLE_GEOMETRY_CTE},
per_ride AS (
  SELECT activity_id, athlete_id, CAST(date_trunc('week', CAST(min("timestamp") AS DATE)) AS DATE) AS week,
    max(distance) AS length, max(elapsed_seconds) AS duration,
    sum(CASE WHEN altitude_diff > 0 THEN altitude_diff ELSE 0.0 END) AS gain
  FROM sample_geometry GROUP BY activity_id, athlete_id
)
SELECT athlete_id, week, count(*) AS rides, sum(length) AS distance_meters, sum(duration) AS duration_seconds,
  sum(gain) AS elevation_gain
FROM per_ride GROUP BY athlete_id, week"""


def terrain_mix_by_athlete(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete: share of forward distance in each slope band over all recorded rides."""
    return rides.terrain_mix(rides.sample_geometry(read_samples(spark, base), keep=("athlete_id",)))


TERRAIN_MIX_BY_ATHLETE_SQL = f"""WITH {SAMPLE_GEOMETRY_CTE}
SELECT athlete_id, sum(distance_diff) AS total_meters,
  {", ".join(f"sum(CASE WHEN slope_color = '{b}' THEN distance_diff ELSE 0.0 END) / sum(distance_diff) AS {b}_pct"
             for b in BANDS)}
FROM sample_geometry WHERE distance_diff > 0 GROUP BY athlete_id"""


# --- fills and quality -----------------------------------------------------------------------------------------

FILLED_SENSORS = ("power", "temperature", "altitude", "distance", "grade", "heart_rate", "cadence")


def fill_sensor_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Distinct samples with each sensor gap filled from the nearest earlier, else later, value of its ride."""
    samples = read_samples(spark, base).select("activity_id", "seq", "timestamp", *FILLED_SENSORS)
    out = rides.fill_sensor_gaps(samples, FILLED_SENSORS)
    return out.select("activity_id", "seq", "timestamp", *FILLED_SENSORS)


def _fill_sql(c: str) -> str:
    return (f"coalesce({c}, last_value({c} IGNORE NULLS) OVER (PARTITION BY activity_id ORDER BY \"timestamp\", seq "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER (PARTITION BY "
            f"activity_id ORDER BY \"timestamp\", seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}")


FILL_SENSOR_GAPS_SQL = f"""WITH {DISTINCT_SAMPLES_CTE}
SELECT activity_id, seq, "timestamp", {", ".join(_fill_sql(c) for c in FILLED_SENSORS)}
FROM distinct_samples"""


def sample_quality_report(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    """NULL, NaN and infinite cell counts per sensor column; strict mode checks required columns first."""
    return quality.quality_report(read_table(spark, base, "ride_samples"), strict=strict)


def _quality_sql() -> str:
    parts = []
    for name, dtype in SENSOR_COLUMNS:
        floating = dtype == "double"
        nans = f"count(*) FILTER (WHERE isnan({name}))" if floating else "0"
        infs = f"count(*) FILTER (WHERE isinf({name}))" if floating else "0"
        req = "true" if name in ("distance", "altitude") else "false"
        parts.append(f"""SELECT '{name}' AS "column", count(*) AS row_count, count(*) FILTER (WHERE {name} IS NULL)
  AS nulls, CAST({nans} AS BIGINT) AS nans, CAST({infs} AS BIGINT) AS infinites, {req} AS required FROM ride_samples""")
    return "\nUNION ALL\n".join(parts)


SAMPLE_QUALITY_REPORT_SQL = _quality_sql()


# --- unplanned rides -------------------------------------------------------------------------------------------

def unplanned_rides(spark: SparkSession, base: str) -> DataFrame:
    """Recorded rides that no planned workout claims, with their distinct record counts."""
    from velotrail.operators.selection import exclude_planned
    samples = read_table(spark, base, "ride_samples")
    per_ride = samples.groupBy("activity_id", "athlete_id").agg(F.count_distinct("seq").alias("samples"))
    return exclude_planned(per_ride, read_table(spark, base, "calendar_events"))


UNPLANNED_RIDES_SQL = """SELECT activity_id, athlete_id, count(DISTINCT seq) AS samples
FROM ride_samples r
WHERE NOT EXISTS (SELECT 1 FROM calendar_events e WHERE e.paired_activity_id = r.activity_id)
GROUP BY activity_id, athlete_id"""

