"""Shared pieces of the reference SQL (DuckDB dialect) used to check the jobs."""


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


SLOPE_BAND_CASE = """CASE WHEN {s} <= -15 THEN 'dh_extreme' WHEN {s} <= -1 THEN 'dh' WHEN {s} <= 4 THEN 'green'
  WHEN {s} <= 8 THEN 'yellow' WHEN {s} <= 12 THEN 'orange' WHEN {s} <= 20 THEN 'red' ELSE 'black' END"""

BANDS = ("dh_extreme", "dh", "green", "yellow", "orange", "red", "black")


def slope_sql(rise: str, run: str) -> str:
    return f"greatest(-100.0, least(100.0, CASE WHEN {run} <> 0 THEN {rise} / {run} * 100 ELSE 0.0 END))"


def distinct_samples_cte(source: str = "ride_samples") -> str:
    """Distinct sample records of ``source`` with NaN as NULL."""
    return f"""distinct_samples AS (
  SELECT DISTINCT activity_id, athlete_id, seq, "timestamp",
    {nan_null('distance')} AS distance, {nan_null('altitude')} AS altitude,
    {nan_null('temperature')} AS temperature, {nan_null('power')} AS power, {nan_null('grade')} AS grade,
    heart_rate, cadence, {nan_null('speed')} AS speed,
    {nan_null('position_lat')} AS position_lat, {nan_null('position_long')} AS position_long
  FROM {source}
)"""


def sample_geometry_cte(source: str = "ride_samples") -> str:
    """Per-sample ride geometry over the distinct records of ``source``."""
    return distinct_samples_cte(source) + f""",
filled_samples AS (
  SELECT activity_id, athlete_id, seq, "timestamp", temperature,
    coalesce(distance, 0.0) AS distance, coalesce(altitude, 0.0) AS altitude
  FROM distinct_samples
),
diffed_samples AS (
  SELECT *,
    coalesce(distance - lag(distance) OVER w, 0.0) AS distance_diff,
    coalesce(altitude - lag(altitude) OVER w, 0.0) AS altitude_diff,
    date_diff('microsecond', first_value("timestamp") OVER w, "timestamp") / 1e6 AS elapsed_seconds
  FROM filled_samples
  WINDOW w AS (PARTITION BY activity_id ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sloped_samples AS (
  SELECT *, {slope_sql('altitude_diff', 'distance_diff')} AS slope FROM diffed_samples
),
sample_geometry AS (
  SELECT *, {SLOPE_BAND_CASE.format(s='slope')} AS slope_color FROM sloped_samples
)"""


DISTINCT_SAMPLES_CTE = distinct_samples_cte()
SAMPLE_GEOMETRY_CTE = sample_geometry_cte()

# The prepared daily wellness table.
PREPARED_WELLNESS_CTE = f"""wellness_versions AS (
  SELECT athlete_id, CAST(id AS DATE) AS date, updated, {nan_null('ctl')} AS ctl, {nan_null('atl')} AS atl,
    {nan_null('weight')} AS weight, {nan_null('sportInfo[1].eftp')} AS eftp,
    row_number() OVER (PARTITION BY athlete_id, CAST(id AS DATE) ORDER BY updated DESC) AS version_rank
  FROM wellness_records
),
wellness_days AS (
  SELECT * FROM wellness_versions WHERE version_rank = 1
),
wellness_filled AS (
  SELECT athlete_id, date, atl, ctl,
    lag(ctl) OVER (PARTITION BY athlete_id ORDER BY date) AS ctl_start,
    lag(atl) OVER (PARTITION BY athlete_id ORDER BY date) AS atl_start,
    coalesce(last_value(weight IGNORE NULLS) OVER (PARTITION BY athlete_id ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(weight IGNORE NULLS) OVER (PARTITION BY athlete_id ORDER BY date
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS weight,
    coalesce(last_value(eftp IGNORE NULLS) OVER (PARTITION BY athlete_id ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(eftp IGNORE NULLS) OVER (PARTITION BY athlete_id ORDER BY date
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS eftp
  FROM wellness_days
),
prepared_wellness AS (
  SELECT athlete_id, date, ctl_start, atl_start, atl, ctl,
    CASE WHEN weight = 0 THEN NULL ELSE eftp / weight END AS watt_kg, weight, eftp
  FROM wellness_filled
)"""


def ride_summary_sql(weight: str, source: str = "ride_samples", prelude: str = "") -> str:
    """Reference SQL of the ride summary with band shares weighted by ``weight``.

    ``prelude`` may define ``source`` as extra CTEs (ending with a comma).
    """
    band_sums = ",\n    ".join(
        f"sum(CASE WHEN slope_color = '{b}' THEN {weight} ELSE 0.0 END) AS w_{b}" for b in BANDS)
    ride_sums = ",\n    ".join(f"sum(w_{b}) OVER (PARTITION BY activity_id) AS r_{b}" for b in BANDS)
    total = " + ".join(f"r_{b}" for b in BANDS)
    shares = ",\n  ".join(f"CASE WHEN ({total}) <> 0 THEN r_{b} / ({total}) END AS {b}_pct" for b in BANDS)
    return f"""WITH {prelude}{sample_geometry_cte(source)},
{PREPARED_WELLNESS_CTE},
ride_days AS (
  SELECT activity_id, athlete_id, CAST("timestamp" AS DATE) AS date,
    max(distance) AS distance_meters,
    sum(CASE WHEN altitude_diff > 0 THEN altitude_diff ELSE 0.0 END) AS elevation_gain,
    max(elapsed_seconds) AS duration_seconds,
    CAST(hour(min("timestamp")) AS INTEGER) AS hour_of_day,
    avg(temperature) AS avg_temperature,
    {band_sums}
  FROM sample_geometry
  GROUP BY activity_id, athlete_id, CAST("timestamp" AS DATE)
),
ride_shares AS (
  SELECT *, {ride_sums} FROM ride_days
)
SELECT d.athlete_id, d.activity_id, d.date, d.distance_meters, d.elevation_gain, d.duration_seconds, d.hour_of_day,
  w.atl_start, w.ctl_start, w.watt_kg, d.avg_temperature,
  {shares}
FROM ride_shares d JOIN prepared_wellness w ON d.athlete_id = w.athlete_id AND d.date = w.date
WHERE d.distance_meters IS NOT NULL AND d.elevation_gain IS NOT NULL AND d.duration_seconds IS NOT NULL
  AND d.hour_of_day IS NOT NULL AND d.avg_temperature IS NOT NULL AND w.atl_start IS NOT NULL
  AND w.ctl_start IS NOT NULL AND w.watt_kg IS NOT NULL"""
