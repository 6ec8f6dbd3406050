import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotrail.ml import  split


def keys(spark, n):
    return spark.range(n).select(F.concat(F.lit("i"), F.col("id").cast("string")).alias("activity_id"))


@pytest.mark.parametrize("n", [0, 1, 4, 7, 23, 101])
def test_split_sizes_are_exact(spark, n):
    out = split.split_rides(keys(spark, n)).groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in out}
    train, val, test = split.split_sizes(n)
    assert sizes.get("test", 0) == test == math.ceil(0.2 * n)
    assert sizes.get("validation", 0) == val == math.ceil(0.125 * (n - test))
    assert sizes.get("train", 0) == train


def test_split_ignores_partitioning_and_repeats(spark):
    df = keys(spark, 57)
    a = sorted(split.split_rides(df).collect())
    b = sorted(split.split_rides(df.union(df).repartition(9)).collect())
    assert a == b


@pytest.mark.parametrize("n", [5, 12, 89])
def test_fold_sizes(spark, n):
    df = spark.range(n).withColumn("date", F.lit("2024-01-01")).withColumnRenamed("id", "activity_id")
    sizes = sorted(((r["fold"], r["count"]) for r in
                    split.assign_folds(df, ["activity_id", "date"]).groupBy("fold").count().collect()))
    expected = [(k, math.ceil(n / 5) if k < n % 5 else n // 5) for k in range(5)]
    assert sizes == [e for e in expected if e[1] > 0]


WINDOW = [[1.0, 10.0], [2.0, 20.0], [3.0, 30.0], [4.0, 40.0], [5.0, 50.0], [6.0, 60.0]]


def windows(spark, n=40):
    rows = [(f"r{i}", i, WINDOW, 1.0) for i in range(n)]
    return spark.createDataFrame(rows, "activity_id string, end_seq long, window array<array<double>>, label double")
