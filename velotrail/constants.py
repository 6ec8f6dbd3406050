"""Names and values shared by the jobs."""

# Slope bands in percent grade, steepest descent first. Bands are right-closed:
# dh_extreme <= -15 < dh <= -1 < green <= 4 < yellow <= 8 < orange <= 12 < red <= 20 < black.
SLOPE_BANDS = ("dh_extreme", "dh", "green", "yellow", "orange", "red", "black")
SLOPE_BAND_UPPER_EDGES = (-15.0, -1.0, 4.0, 8.0, 12.0, 20.0)
SLOPE_LIMIT_PCT = 100.0

# Bands drawn in blue on a route map (descents).
DESCENT_BANDS = ("dh", "dh_extreme")

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8

# Fractions of a route's length at which route-time checkpoints are reported.
CHECKPOINT_FRACTIONS = (0.25, 0.5, 0.75, 1.0)

# Sensor columns of a sample table, with their Spark types.
SENSOR_COLUMNS = (
    ("distance", "double"),
    ("altitude", "double"),
    ("temperature", "double"),
    ("power", "double"),
    ("grade", "double"),
    ("heart_rate", "int"),
    ("cadence", "int"),
    ("speed", "double"),
    ("position_lat", "double"),
    ("position_long", "double"),
)
SAMPLE_KEY_COLUMNS = (("activity_id", "string"), ("athlete_id", "bigint"), ("seq", "bigint"),
                      ("timestamp", "timestamp_ntz"))
REQUIRED_SAMPLE_COLUMNS = ("activity_id", "timestamp", "distance", "altitude")

# Columns of the prepared daily wellness table.
WELLNESS_COLUMNS = ("athlete_id", "date", "ctl_start", "atl_start", "atl", "ctl", "watt_kg", "weight", "eftp")
WELLNESS_CONTEXT = ("ctl_start", "atl_start", "atl", "ctl", "watt_kg", "weight", "eftp")

# Route-time model: features in model order, and the label.
ROUTE_TIME_FEATURES = (
    "distance_meters", "elevation_gain", "hour_of_day", "atl_start", "ctl_start", "watt_kg", "avg_temperature",
    "dh_extreme_pct", "dh_pct", "green_pct", "yellow_pct", "orange_pct", "red_pct", "black_pct",
)
ROUTE_TIME_LABEL = "duration_seconds"

# Power model: features in model order, and the label.
POWER_FEATURES = (
    "grade", "ascent_meters", "distance_meters", "atl_start", "ctl_start", "watt_kg", "temperature",
    "distance_diff", "grade_5s_avg", "grade_diff", "grade_30s_avg",
)
POWER_LABEL = "power_5s_avg"

# Window augmentation methods for sequence training.
AUGMENTATION_METHODS = ("noise", "scaling", "shifting", "time_warping")

SEED = 42
