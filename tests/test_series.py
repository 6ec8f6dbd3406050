import pytest
from pyspark.sql import functions as F

from velotrail.operators import series


def ordered(spark, values, rides=None):
    rides = rides or ["r"] * len(values)
    rows = [(ride, i, None if v is None else float(v)) for i, (ride, v) in enumerate(zip(rides, values))]
    return spark.createDataFrame(rows, "ride string, pos long, x double")


def column(df, name="x"):
    return [r[name] for r in df.orderBy("ride", "pos").collect()]


def test_fill_gaps_forward_then_back(spark):
    df = ordered(spark, [None, 10, None, None, 40, None])
    assert column(series.fill_gaps(df, ["x"], ["ride"], ["pos"])) == [10, 10, 10, 10, 40, 40]


def test_fill_gaps_never_crosses_series(spark):
    df = ordered(spark, [5, None, None, 7], rides=["a", "a", "b", "b"])
    assert column(series.fill_gaps(df, ["x"], ["ride"], ["pos"])) == [5, 5, 7, 7]


def test_interpolate_linear_with_edge_fills(spark):
    df = ordered(spark, [None, 10, None, None, 40, None])
    assert column(series.interpolate(df, ["x"], ["ride"], ["pos"])) == pytest.approx([10, 10, 20, 30, 40, 40])


def test_interpolate_all_null_stays_null(spark):
    df = ordered(spark, [None, None])
    assert column(series.interpolate(df, ["x"], ["ride"], ["pos"])) == [None, None]


def test_rolling_mean_of_up_to_n_rows(spark):
    df = ordered(spark, [100, 200, 300, 400, 500, 600])
    w = series.series_window(["ride"], ["pos"])
    out = df.withColumn("m", series.rolling_mean("x", 5, w))
    assert column(out, "m") == pytest.approx([100, 150, 200, 250, 300, 400])


def test_window_counts(spark):
    df = ordered(spark, [1, 2, 3, 4, 5, 6]).withColumn("y", F.col("x") * 10)
    train = series.training_windows(df, 3, ["x"], "y", partition=["ride"], order=["pos"], end_key="pos")
    infer = series.inference_windows(df, 3, ["x"], partition=["ride"], order=["pos"], end_key="pos")
    assert train.count() == 3
    assert infer.count() == 4
    first = train.orderBy("end_seq").first()
    assert first["window"] == [[1.0], [2.0], [3.0]] and first["label"] == 40.0 and first["end_seq"] == 3
    last = infer.orderBy(F.desc("end_seq")).first()
    assert last["window"] == [[4.0], [5.0], [6.0]] and last["end_seq"] == 5


def test_windows_never_span_series(spark):
    df = ordered(spark, [1, 2, 3, 4, 5], rides=["a", "a", "a", "b", "b"])
    assert series.inference_windows(df, 3, ["x"], partition=["ride"], order=["pos"], end_key="pos").count() == 1
