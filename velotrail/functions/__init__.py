"""Column expressions used across the jobs. All take and return ``Column``s."""
from velotrail.functions.terrain import band_color, positive_part, slope_band, slope_pct, watts_per_kg
from velotrail.functions.timeparts import epoch_millis_to_wall_clock, ntz_midnight, seconds_between

__all__ = [
    "band_color", "epoch_millis_to_wall_clock",
     "ntz_midnight", "positive_part", "seconds_between", "slope_band",
    "slope_pct", "watts_per_kg",
]
