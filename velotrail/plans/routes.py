"""Jobs over planned routes: geometry, checkpoint features and map/chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrail.constants import CHECKPOINT_FRACTIONS, EARTH_RADIUS_M
from velotrail.operators import routes
from velotrail.plans.sql_parts import BANDS, SLOPE_BAND_CASE, slope_sql
from velotrail.sources.tables import read_table


def route_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "route_points")


def route_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Per route point in both riding directions: step, climb, slope, band and running distance."""
    return routes.route_geometry(route_points(spark, base))


def forward_geometry(spark: SparkSession, base: str) -> DataFrame:
    return routes.route_geometry(route_points(spark, base), directions=(False,))


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
         f"pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"{2 * EARTH_RADIUS_M} * asin(sqrt(CASE WHEN ({a}) > 1.0 THEN 1.0 ELSE ({a}) END))"


ROUTE_GEOMETRY_CTE = f"""oriented AS (
  SELECT route_id, d.reverse,
    CASE WHEN d.reverse THEN row_number() OVER (PARTITION BY route_id, d.reverse ORDER BY point_idx DESC) - 1
         ELSE point_idx END AS point_idx,
    latitude, longitude, altitude
  FROM route_points, (VALUES (false), (true)) d(reverse)
),
stepped AS (
  SELECT *,
    coalesce({_haversine_sql('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')}, 0.0)
      AS distance,
    coalesce(altitude - lag(altitude) OVER w, 0.0) AS altitude_diff
  FROM oriented WINDOW w AS (PARTITION BY route_id, reverse ORDER BY point_idx)
),
sloped AS (
  SELECT *, {slope_sql('altitude_diff', 'distance')} AS slope,
    coalesce(distance - lag(distance) OVER w, 0.0) AS distance_diff,
    sum(distance) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distance_accumulated
  FROM stepped WINDOW w AS (PARTITION BY route_id, reverse ORDER BY point_idx)
),
route_geometry AS (
  SELECT route_id, reverse, point_idx, latitude, longitude, altitude, distance, altitude_diff, slope,
    {SLOPE_BAND_CASE.format(s='slope')} AS slope_color, distance_diff, distance_accumulated
  FROM sloped
)"""

ROUTE_GEOMETRY_SQL = f"WITH {ROUTE_GEOMETRY_CTE} SELECT * FROM route_geometry"


def route_checkpoint_features(spark: SparkSession, base: str) -> DataFrame:
    """Per route, direction and checkpoint (25/50/75/100 %): distance, climbing, band shares, position."""
    return routes.checkpoint_features(route_geometry(spark, base))


def _checkpoint_sql() -> str:
    fractions = ", ".join(f"({f}::DOUBLE)" for f in CHECKPOINT_FRACTIONS)
    shares = ",\n  ".join(
        f"CASE WHEN sum(g.distance) <> 0 THEN sum(CASE WHEN g.slope_color = '{b}' THEN g.distance ELSE 0.0 END)"
        f" / sum(g.distance) END AS {b}_pct" for b in BANDS)
    return f"""WITH {ROUTE_GEOMETRY_CTE},
totals AS (
  SELECT route_id, reverse, arg_max(distance_accumulated, point_idx) AS total FROM route_geometry
  GROUP BY route_id, reverse
),
prefixes AS (
  SELECT t.route_id, t.reverse, f.fraction, t.total FROM totals t, (VALUES {fractions}) f(fraction)
)
SELECT p.route_id, p.reverse, '0-' || CAST(CAST(round(p.fraction * 100) AS INTEGER) AS VARCHAR) || '%' AS quart,
  sum(g.distance) AS distance_meters,
  sum(CASE WHEN g.altitude_diff > 0 THEN g.altitude_diff ELSE 0.0 END) AS elevation_gain,
  {shares},
  arg_max(g.latitude, g.point_idx) AS lat, arg_max(g.longitude, g.point_idx) AS lon,
  p.total * p.fraction AS distance
FROM prefixes p JOIN route_geometry g ON g.route_id = p.route_id AND g.reverse = p.reverse
  AND g.distance_accumulated <= p.total * p.fraction
GROUP BY p.route_id, p.reverse, p.fraction, p.total"""


ROUTE_CHECKPOINT_FEATURES_SQL = _checkpoint_sql()


def route_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Per route: map centre, start point and number of points."""
    return routes.route_anchors(route_points(spark, base))


ROUTE_ANCHORS_SQL = """SELECT route_id, avg(latitude) AS center_lat, avg(longitude) AS center_lon,
  arg_min(latitude, point_idx) AS start_lat, arg_min(longitude, point_idx) AS start_lon, count(*) AS points
FROM route_points GROUP BY route_id"""


def elevation_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per route point (forward): kilometres from the start and height relative to the first point."""
    return routes.elevation_profile(forward_geometry(spark, base))


ELEVATION_PROFILE_SQL = f"""WITH {ROUTE_GEOMETRY_CTE}
SELECT route_id, point_idx, distance_accumulated / 1000.0 AS km,
  altitude - first_value(altitude) OVER (PARTITION BY route_id ORDER BY point_idx) AS relative_altitude
FROM route_geometry WHERE NOT reverse"""


def route_segments(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive point pairs of each route (forward), coloured by the end point's slope band."""
    return routes.route_segments(forward_geometry(spark, base))


ROUTE_SEGMENTS_SQL = f"""WITH {ROUTE_GEOMETRY_CTE}
SELECT * FROM (
  SELECT route_id, point_idx, lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon,
    latitude AS to_lat, longitude AS to_lon,
    CASE WHEN slope_color IN ('dh', 'dh_extreme') THEN 'blue' ELSE slope_color END AS color,
    row_number() OVER w AS n
  FROM route_geometry WHERE NOT reverse WINDOW w AS (PARTITION BY route_id ORDER BY point_idx)
) WHERE n > 1"""

ROUTE_SEGMENTS_SQL = ROUTE_SEGMENTS_SQL.replace("SELECT * FROM (", "SELECT route_id, point_idx, from_lat, "
                                                "from_lon, to_lat, to_lon, color FROM (", 1)
