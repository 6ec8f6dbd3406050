"""Window summaries of whole blocks of samples, against windows built one by one."""

import numpy as np
import pytest

from support import sf_dir
from velotrail.operators import spans
from velotrail.plans import power


def test_more_samples_make_more_tasks(spark, monkeypatch):
    """So that a task's memory does not grow with the table."""
    base = sf_dir("sf0.001")
    expected = sorted(power.power_features(spark, base).collect())
    monkeypatch.setattr(spans, "SAMPLES_PER_TASK", 300)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dealt = power.power_features(spark, base)
        assert dealt.rdd.getNumPartitions() >= -(-spark.read.parquet(f"{base}/ride_samples.parquet").count() // 300)
        assert sorted(dealt.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_many_samples_go_to_small_tasks(spark):
    """A task's share, and with it its memory, stays the same however many samples there are."""
    assert [spans.tasks_for(spark.range(n)) for n in (100_000, 1_000_000, 10_000_000)] == [None, 20, 200]
