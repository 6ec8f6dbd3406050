"""Seeded, exact-size assignments of rows to folds and of rides to train/validation/test sets.

Exact set sizes need every row's position in one global order. The order is a
seeded 64-bit hash of the row key, which is uniform, so the rows are cut into
hash buckets of equal expected size: positions are the bucket's offset (from a
tiny per-bucket count table) plus the row's rank inside its bucket. No step puts
all rows in one task, and the result depends only on the keys and the seed, not
on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrail.constants import SEED

HASH_BUCKETS = 4096


def hash_positions(df: DataFrame, keys: Sequence[str], seed: int = SEED, buckets: int = HASH_BUCKETS,
                   name: str = "position") -> DataFrame:
    """Adds a 0-based ``name`` column: each row's rank by ``(hash(seed, keys), keys)``, plus ``__n`` (row count).

    The per-bucket count table has at most ``buckets`` rows, so ordering it in one
    partition and broadcasting it are bounded regardless of the data size.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(2 ** 53))
    keyed = df.withColumn("__h", h).withColumn(
        "__bucket", (F.col("__h").cast("double") / float(2 ** 53) * buckets).cast("int"))
    counts = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__count"))
    all_buckets = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__bucket",
        F.coalesce(F.sum("__count").over(all_buckets), F.lit(0)).alias("__offset"),
        F.sum("__count").over(Window.partitionBy(F.lit(1))).alias("__n"),
    )
    local = Window.partitionBy("__bucket").orderBy("__h", *keys)
    ranked = keyed.withColumn("__local", F.row_number().over(local) - 1)
    placed = ranked.join(F.broadcast(offsets), "__bucket")
    return placed.withColumn(name, F.col("__offset") + F.col("__local")).drop(
        "__h", "__bucket", "__local", "__offset")


def assign_folds(df: DataFrame, keys: Sequence[str], k: int = 5, seed: int = SEED) -> DataFrame:
    """Adds ``fold`` in ``0..k-1``; folds ``0 .. (n mod k) - 1`` get ``ceil(n/k)`` rows, the rest ``floor(n/k)``."""
    placed = hash_positions(df, keys, seed)
    return placed.withColumn("fold", (F.col("position") % k).cast("int")).drop("position", "__n")


SPLITS = ("train", "validation", "test")


def split_sizes(n: int, test: float = 0.2, validation: float = 0.125) -> tuple[int, int, int]:
    """(train, validation, test) sizes: ``ceil(test*n)`` test, ``ceil(validation*(n-test))`` validation."""
    n_test = math.ceil(test * n)
    n_val = math.ceil(validation * (n - n_test))
    return n - n_test - n_val, n_val, n_test


def split_rides(rides: DataFrame, key: str = "activity_id", test: float = 0.2, validation: float = 0.125,
                seed: int = SEED) -> DataFrame:
    """One row per distinct ride with ``split`` in train/validation/test; whole rides only."""
    distinct = rides.select(key).distinct()
    placed = hash_positions(distinct, [key], seed)
    n_test = F.ceil(F.lit(test) * F.col("__n"))
    n_val = F.ceil(F.lit(validation) * (F.col("__n") - n_test))
    split = (F.when(F.col("position") < n_test, F.lit("test"))
             .when(F.col("position") < n_test + n_val, F.lit("validation"))
             .otherwise(F.lit("train")))
    return placed.select(key, split.alias("split"))
