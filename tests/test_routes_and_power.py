import datetime as dt

import pytest
from pyspark.sql import functions as F

from velotrail.operators import power, rides
from velotrail.sources.tables import conform_samples

POINTS = "route_id string, point_idx long, latitude double, longitude double, altitude double"


def route(spark):
    pts = [("r", 0, 40.0, -4.0, 600.0), ("r", 1, 40.001, -4.0, 610.0), ("r", 2, 40.001, -4.0, 610.0),
           ("r", 3, 40.003, -4.001, None), ("r", 4, 40.004, -4.002, 590.0), ("one", 0, 41.0, -3.0, None)]
    return spark.createDataFrame(pts, POINTS)


SAMPLES = ("activity_id string, athlete_id long, seq long, timestamp timestamp_ntz, distance double, "
           "altitude double, temperature double, power double, grade double")


def test_power_curve_matches_brute_force(spark):
    start = dt.datetime(2024, 12, 1, 9)
    powers = [100, 200, None, 300, 300, 300, 50, 400, 400, 400, 400, 400, 10]
    rows = [("a", 7, i, start + dt.timedelta(seconds=i), 0.0, 0.0, 20.0, None if p is None else float(p), 0.0)
            for i, p in enumerate(powers)]
    rows += [("b", 7, 0, start, 0.0, 0.0, 20.0, 999.0, 0.0)]
    samples = conform_samples(spark.createDataFrame(rows, SAMPLES))
    listing = spark.createDataFrame([("a", "Ride"), ("b", "Run")], "activity_id string, type string")
    out = {r.duration_samples: r.best_mean_power for r in
           power.power_curve(samples, listing, durations=(1, 3, 5, 20)).collect()}
    def best(d):
        runs = [powers[i:i + d] for i in range(len(powers) - d + 1)]
        full = [sum(r) / d for r in runs if None not in r]
        return max(full) if full else None
    assert out == {d: best(d) for d in (1, 3, 5) if best(d) is not None}


def test_power_features_stay_within_rides(spark):
    start = dt.datetime(2024, 6, 1, 9)
    rows = []
    for ride, base in (("a", 0.0), ("b", 1000.0)):
        for i in range(8):
            rows.append((ride, 1, i, start + dt.timedelta(seconds=i), base + 10.0 * i, 100.0 + i, None if i < 2
                         else 20.0, 100.0 + 10 * i, 1.0 * i))
    enriched = conform_samples(spark.createDataFrame(rows, SAMPLES)).withColumns(
        {"atl_start": F.lit(10.0), "ctl_start": F.lit(20.0), "watt_kg": F.lit(3.0)})
    out = {(r.activity_id, r.seq): r for r in power.power_features(enriched).collect()}
    assert len(out) == 16
    first_b = out[("b", 0)]
    assert first_b.distance_diff == 10.0 and first_b.temperature == 20.0 and first_b.ascent_meters == 0.0
    assert out[("a", 4)].power_5s_avg == pytest.approx(120.0)
    assert out[("a", 7)].grade_30s_avg == pytest.approx(3.5)


def test_fill_sensor_gaps_never_crosses_rides(spark):
    start = dt.datetime(2024, 6, 1, 9)
    rows = [("a", 1, 0, start, None, 1.0, 20.0, None, None), ("a", 1, 1, start, None, 1.0, None, 5.0, None),
            ("b", 1, 0, start, 3.0, 1.0, None, None, None)]
    samples = rides.drop_repeated_records(conform_samples(spark.createDataFrame(rows, SAMPLES)))
    out = {(r.activity_id, r.seq): r for r in rides.fill_sensor_gaps(samples, ["power", "temperature"]).collect()}
    assert out[("a", 0)].power == 5.0 and out[("a", 1)].temperature == 20.0
    assert out[("b", 0)].power is None and out[("b", 0)].temperature is None


def long_rides(spark):
    """Two rides with pauses, copies, missing and back-in-time readings; ride b crosses midnight."""
    rows = []
    for ride, athlete, start in (("a", 1, dt.datetime(2024, 5, 1, 9, 59, 20)),
                                 ("b", 2, dt.datetime(2024, 5, 1, 23, 59, 10))):
        t = start
        for seq in range(90):
            t += dt.timedelta(seconds=-2 if seq % 23 == 7 else (1 if seq % 9 else 41))
            power_w = None if seq % 7 in (0, 1) or seq < 3 else 100.0 + (seq * 37) % 90
            altitude = None if seq % 11 == 5 else 500.0 + (seq % 6) * 2.5
            grade = None if seq % 13 == 4 else (seq % 5) - 2.0
            distance = None if seq < 2 else 7.0 * seq - (500.0 if seq == 60 else 0.0)
            temperature = None if ride == "b" and seq < 50 else 18.0 + seq % 3
            row = (ride, athlete, seq, t, distance, altitude, temperature, power_w, grade)
            rows.append(row)
            if seq % 10 == 3:
                rows.append(row)
    return conform_samples(spark.createDataFrame(rows, SAMPLES))


def day_context(spark):
    rows = [(1, dt.date(2024, 5, 1), 25.0, 30.0, 2.0), (1, dt.date(2024, 4, 30), 24.0, 29.0, None),
            (2, dt.date(2024, 5, 2), 40.0, 50.0, 3.0)]
    return spark.createDataFrame(rows, "athlete_id long, date date, atl_start double, ctl_start double, "
                                       "watt_kg double")


@pytest.mark.parametrize("gaps", ["fill", "interpolate"])
@pytest.mark.parametrize("seconds", [1, 5, 30, 86400])
def test_power_features_by_span_equal_whole_ride_windows(spark, seconds, gaps):
    samples = long_rides(spark)
    wellness = day_context(spark)
    full = wellness.withColumns({c: F.lit(None).cast("double") for c in ("atl", "ctl", "weight", "eftp")})
    enriched = rides.attach_wellness(rides.drop_repeated_records(samples), full)
    expected = power.power_features(enriched, gaps=gaps)
    got = power.power_features_by_span(samples.repartition(3, "seq"), wellness, span_seconds=seconds, gaps=gaps)
    assert got.columns == expected.columns
    exp = {(r.activity_id, r.seq): r for r in expected.collect()}
    out = {(r.activity_id, r.seq): r for r in got.collect()}
    assert set(out) == set(exp) and len(out) > 150
    for key, row in exp.items():
        for c in expected.columns[3:]:
            assert out[key][c] == pytest.approx(row[c], rel=1e-9, abs=1e-9), (key, c)


@pytest.mark.parametrize(("seconds", "block"), [(1, 1), (30, 7), (86400, 25), (3600, 1000)])
def test_power_curve_does_not_depend_on_blocks(spark, seconds, block):
    """Runs that start in one block or span and end in another count like any other."""
    samples = long_rides(spark)
    listing = spark.createDataFrame([("a", "Ride"), ("b", "VirtualRide")], "activity_id string, type string")
    rides_, best = {}, {}
    for r in samples.dropDuplicates(["activity_id", "seq"]).orderBy("activity_id", "timestamp", "seq").collect():
        rides_.setdefault(r["athlete_id"], []).append(r["power"])
    for athlete, watts in rides_.items():
        for d in (1, 2, 5, 12):
            runs = [watts[k:k + d] for k in range(len(watts) - d + 1)]
            if full := [sum(run) / d for run in runs if None not in run]:
                best[athlete, d] = max(full)
    got = power.power_curve(samples.repartition(3, "seq"), listing, newest="2024-05-03", durations=(1, 2, 5, 12), span_seconds=seconds, block=block)
    assert {(r["athlete_id"], r["duration_samples"]): pytest.approx(r["best_mean_power"]) for r in got.collect()} == best


def test_power_features_by_span_rejects_spans_across_days(spark):
    with pytest.raises(ValueError):
        power.power_features_by_span(long_rides(spark), day_context(spark), span_seconds=7)


@pytest.mark.parametrize(("seconds", "length"), [(1, 1), (5, 4), (1, 37), (60, 37)])
def test_span_windows_equal_whole_ride_windows(spark, seconds, length):
    from velotrail.constants import POWER_FEATURES, POWER_LABEL
    from velotrail.operators import series, spans

    features = power.power_features_by_span(long_rides(spark), day_context(spark), span_seconds=seconds,
                                            keep_span=True)
    plain = features.drop(spans.SPAN)
    cases = [
        (spans.training_windows(features, length, POWER_FEATURES, POWER_LABEL),
         series.training_windows(plain, length, POWER_FEATURES, POWER_LABEL)),
        (spans.inference_windows(features, length, POWER_FEATURES),
         series.inference_windows(plain, length, POWER_FEATURES)),
    ]
    for got, expected in cases:
        assert got.columns == expected.columns
        rows = sorted(got.collect())
        assert rows == sorted(expected.collect())
        assert len(rows) > 0
