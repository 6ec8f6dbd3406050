"""Even shards by longest-processing-time scheduling.

Rows that must stay together form groups. The groups, largest first, each go to the shard
with the least load so far. A group of at least 1/``UNITS`` of all bytes is scheduled on its
own, and there can be at most ``UNITS`` of those; smaller groups are first pooled by the hash
of their key into ``UNITS`` bundles. So the schedule has at most ``2 * UNITS`` entries however
many rows there are, and no shard is off by more than the last entry it got.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrail.llm.storage import stored

UNITS = 24_000
BUCKETS = 64
ROWS_PER_BUCKET = 1_000_000


def schedule(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Shard of each (name, size): the largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[name] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def into_shards(rows: DataFrame, shards: int, size_col: str, key_col: str) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Rows with equal ``key_col`` (null counts as a key) share a shard; total ``size_col`` per
    shard is near equal unless one group alone is larger than a fair share. An empty table
    gives an empty result. The columns ``shard``, ``slot``, ``_unit`` and ``_bucket`` are
    replaced if ``rows`` has them.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot", "_unit", "_bucket")
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64(F.col(key_col)), F.lit(UNITS)))
    total = rows.agg(F.sum(size_col), F.count("*")).first()
    groups = rows.groupBy(key_col).agg(F.sum(size_col).alias("size"))
    units = (
        groups.withColumn("_unit", F.when(F.col("size") * UNITS >= (total[0] or 0), F.concat(F.lit("group "), F.coalesce(F.col(key_col).cast("string"), F.lit("null")))).otherwise(bundle))
        .groupBy("_unit").agg(F.sum("size").alias("size")).collect())  # 2 * UNITS rows at most
    placed = schedule([(u["_unit"], u["size"]) for u in units], shards)
    table = F.broadcast(spark.createDataFrame(list(placed.items()), "unit string, shard int"))
    alone, pooled = table.select(F.col("unit").alias("_alone"), F.col("shard").alias("_a")), table.select(F.col("unit").alias("_pooled"), F.col("shard").alias("_b"))
    own = F.concat(F.lit("group "), F.coalesce(F.col(key_col).cast("string"), F.lit("null")))
    dealt = (
        rows.join(F.broadcast(alone), F.col("_alone") == own, "left").join(F.broadcast(pooled), F.col("_pooled") == bundle, "left")
        .withColumn("shard", F.coalesce("_a", "_b")).drop("_alone", "_a", "_pooled", "_b"))

    # Slots: rows are numbered within (shard, bucket), and each bucket starts where the one before it ends.
    buckets = max(BUCKETS, total[1] // (shards * ROWS_PER_BUCKET))
    columns = [c for c in dealt.columns if c != "shard"]
    dealt = stored(dealt.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")), "shards")
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_bucket").agg(F.count("*").alias("n")).select(
        "shard", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_bucket").orderBy(*columns)
    return (
        dealt.withColumn("slot", F.row_number().over(within) - 1)
        .join(starts, ["shard", "_bucket"]).withColumn("slot", F.col("slot") + F.col("_start"))
        .select(*columns, "shard", "slot"))
