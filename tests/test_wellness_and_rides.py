import datetime as dt

import pytest
from velotrail.operators import rides
from velotrail.operators.wellness import latest_wellness, prepare_wellness
from velotrail.sources.tables import conform_samples

WELLNESS_SCHEMA = ("athlete_id long, id string, ctl double, atl double, weight double, "
                   "sportInfo array<struct<type:string, eftp:double>>, updated timestamp_ntz")
T0 = dt.datetime(2024, 1, 10)


def wellness_rows(spark, rows):
    return spark.createDataFrame(rows, WELLNESS_SCHEMA)


def test_prepare_wellness_worked_example(spark):
    raw = wellness_rows(spark, [
        (1, "2024-01-01", 20.0, 30.0, None, [], T0),
        (1, "2024-01-02", 21.0, 35.0, 80.0, [("Ride", 200.0)], T0),
        (1, "2024-01-04", 22.0, 28.0, None, [("Ride", 220.0), ("Run", 999.0)], T0),
    ])
    out = {r.date.isoformat(): r for r in prepare_wellness(raw).collect()}
    assert out["2024-01-01"].ctl_start is None and out["2024-01-01"].watt_kg == pytest.approx(2.5)
    assert (out["2024-01-02"].ctl_start, out["2024-01-02"].atl_start) == (20.0, 30.0)
    assert (out["2024-01-04"].ctl_start, out["2024-01-04"].atl_start) == (21.0, 35.0)
    assert out["2024-01-04"].watt_kg == pytest.approx(2.75)
    assert out["2024-01-04"].eftp == 220.0


def test_prepare_wellness_latest_version_repeats_and_athletes(spark):
    raw = wellness_rows(spark, [
        (1, "2024-01-01", 20.0, 30.0, 70.0, [("Ride", 210.0)], T0),
        (1, "2024-01-01", 25.0, 31.0, 70.0, [("Ride", 210.0)], T0 + dt.timedelta(days=1)),
        (1, "2024-01-01", 25.0, 31.0, 70.0, [("Ride", 210.0)], T0 + dt.timedelta(days=1)),
        (1, "2024-01-02", 26.0, 32.0, 0.0, None, T0),
        (2, "2024-01-02", 40.0, 50.0, None, None, T0),
    ])
    out = {(r.athlete_id, r.date.isoformat()): r for r in prepare_wellness(raw).collect()}
    assert len(out) == 3
    assert out[(1, "2024-01-01")].ctl == 25.0
    assert out[(1, "2024-01-02")].ctl_start == 25.0
    assert out[(1, "2024-01-02")].watt_kg is None
    assert out[(2, "2024-01-02")].ctl_start is None and out[(2, "2024-01-02")].weight is None
    latest = {r.athlete_id: r.date.isoformat() for r in latest_wellness(prepare_wellness(raw)).collect()}
    assert latest == {1: "2024-01-02", 2: "2024-01-02"}


def test_prepare_wellness_fails_on_unreadable_date(spark):
    raw = wellness_rows(spark, [(1, "not a date", 20.0, 30.0, None, None, T0)])
    with pytest.raises(Exception):
        prepare_wellness(raw).collect()


SAMPLE_SCHEMA = ("activity_id string, athlete_id long, seq long, timestamp timestamp_ntz, distance double, "
                 "altitude double, temperature double")


def worked_ride(spark, repeat_some=False):
    start = dt.datetime(2024, 5, 1, 9, 0, 0)
    pts = [(0, 100), (100, 104), (200, 114), (200, 115), (300, 100), (400, 125)]
    rows = [("r1", 1, i, start + dt.timedelta(seconds=10 * i), float(d), float(a), 20.0)
            for i, (d, a) in enumerate(pts)]
    if repeat_some:
        rows = rows + rows[2:4]
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def day_wellness(spark, day="2024-05-01"):
    return spark.createDataFrame([(1, dt.date.fromisoformat(day), 30.0, 20.0, 3.0)],
                                 "athlete_id long, date date, atl_start double, ctl_start double, watt_kg double")


@pytest.mark.parametrize("weight,expected", [
    ("distance", {"dh_extreme_pct": 1 / 4, "green_pct": 1 / 4, "orange_pct": 1 / 6, "black_pct": 1 / 3}),
    ("distance_diff", {"dh_extreme_pct": 1 / 4, "green_pct": 1 / 4, "orange_pct": 1 / 4, "black_pct": 1 / 4}),
])
def test_ride_summary_worked_example(spark, weight, expected):
    out = rides.summarize_rides(conform_samples(worked_ride(spark, repeat_some=True)), day_wellness(spark),
                                weight=weight).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.distance_meters, row.elevation_gain, row.duration_seconds, row.hour_of_day) == (400.0, 40.0, 50.0, 9)
    for band in ("dh_extreme", "dh", "green", "yellow", "orange", "red", "black"):
        assert getattr(row, f"{band}_pct") == pytest.approx(expected.get(f"{band}_pct", 0.0))


def test_ride_summary_drops_day_without_wellness_and_ignores_partitioning(spark):
    samples = conform_samples(worked_ride(spark))
    assert rides.summarize_rides(samples, day_wellness(spark, "2024-05-02")).count() == 0
    a = rides.summarize_rides(samples, day_wellness(spark)).collect()
    b = rides.summarize_rides(samples.repartition(7, "seq"), day_wellness(spark)).collect()
    assert a == b


def test_geometry_first_sample_and_zero_steps(spark):
    geom = rides.sample_geometry(rides.drop_repeated_records(conform_samples(worked_ride(spark, True))))
    rows = geom.orderBy("seq").collect()
    assert len(rows) == 6
    assert rows[0].distance_diff == 0.0 and rows[0].slope == 0.0 and rows[0].elapsed_seconds == 0.0
    assert rows[1].slope_color == "green" and rows[3].slope == 0.0 and rows[4].slope_color == "dh_extreme"


def test_attach_wellness_exact_date_only(spark):
    samples = conform_samples(worked_ride(spark))
    wellness = spark.createDataFrame(
        [(1, dt.date(2024, 4, 30), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)],
        "athlete_id long, date date, ctl_start double, atl_start double, atl double, ctl double, watt_kg double, "
        "weight double, eftp double")
    out = rides.attach_wellness(rides.tag_samples(samples), wellness).collect()
    assert len(out) == 6 and all(r.ctl_start is None for r in out)


def spanned_ride(spark):
    """Two rides with gaps, pauses, copies and missing readings, crossing many 5-second spans."""
    rows = []
    for ride, athlete, start in (("a", 1, dt.datetime(2024, 5, 1, 9, 59, 57)), ("b", 2, dt.datetime(2024, 5, 1, 23, 59, 50))):
        t = start
        for seq in range(40):
            t += dt.timedelta(seconds=1 if seq % 9 else 13)
            power = None if seq % 7 in (0, 1) or seq < 3 else 100.0 + seq
            altitude = None if seq % 11 == 5 else 500.0 + (seq % 6) * 2.5
            rows.append((ride, athlete, seq, t, 7.0 * seq, altitude, 20.0, power, None, 120, 80))
            if seq % 10 == 3:
                rows.append((ride, athlete, seq, t, 7.0 * seq, altitude, 20.0, power, None, 120, 80))
    schema = ("activity_id string, athlete_id long, seq long, timestamp timestamp_ntz, distance double, "
              "altitude double, temperature double, power double, grade double, heart_rate int, cadence int")
    return conform_samples(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("seconds", [1, 5, 17])
def test_span_split_geometry_equals_whole_ride(spark, seconds):
    samples = spanned_ride(spark)
    whole = rides.sample_geometry(samples, keep=("athlete_id",), span_seconds=10 ** 8)
    split = rides.sample_geometry(samples.repartition(5, "seq"), keep=("athlete_id",), span_seconds=seconds)
    assert whole.count() == 80
    assert sorted(split.collect()) == sorted(whole.collect())


@pytest.mark.parametrize("seconds", [1, 5, 17])
def test_span_split_fills_equal_whole_ride(spark, seconds):
    samples = spanned_ride(spark)
    cols = ["power", "altitude", "grade"]
    whole = rides.fill_sensor_gaps(samples, cols, span_seconds=10 ** 8).select("activity_id", "seq", *cols)
    split = rides.fill_sensor_gaps(samples, cols, span_seconds=seconds).select("activity_id", "seq", *cols)
    assert sorted(split.collect()) == sorted(whole.collect())
    first = {r.activity_id: r for r in whole.filter("seq = 0").collect()}
    assert first["a"].power == 103.0 and first["a"].grade is None


@pytest.mark.parametrize("seconds", [1, 7, 3600])
def test_span_wellness_equals_whole_ride_join(spark, seconds):
    samples = spanned_ride(spark)
    wellness = spark.createDataFrame(
        [(1, dt.date(2024, 5, 2), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0),
         (2, dt.date(2024, 5, 2), 8.0, None, 9.0, 10.0, 11.0, 12.0, 13.0)],
        "athlete_id long, date date, ctl_start double, atl_start double, atl double, ctl double, watt_kg double, "
        "weight double, eftp double")
    expected = rides.attach_wellness(rides.tag_samples(rides.drop_repeated_records(samples)), wellness)
    got = rides.attach_wellness_by_span(samples, wellness, span_seconds=seconds)
    assert sorted(got.columns) == sorted(expected.columns)
    cols = expected.columns
    rows = sorted(got.select(*cols).collect())
    assert rows == sorted(expected.collect())
    # Ride a has no wellness day; ride b's day has no acute load.
    assert {r.activity_id for r in rows if r.ctl_start is None} == {"a"}
    assert {(r.ctl_start, r.atl_start) for r in rows if r.activity_id == "b"} == {(8.0, None)}
