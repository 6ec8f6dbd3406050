import datetime as dt
import json
import os

from support import  sf_dir
from velotrail.operators import selection
from velotrail.plans import rides as ride_jobs
from velotrail.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def static_plan_text(spark, build):
    """The physical plan without adaptive execution, where exchange reuse is visible in the text."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return plan_text(build())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_ride_summary_plan_scans_and_shuffles_samples_once_without_python(spark):
    text = static_plan_text(spark, lambda: ride_jobs.ride_summary(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    lines = text.splitlines()
    sample_scans = [line for line in lines if "FileScan parquet" in line and "ride_samples" in line]
    span_exchanges = [line for line in lines if "Exchange hashpartitioning(activity_id" in line and "__span" in line
                      and "ReusedExchange" not in line]
    assert len(sample_scans) == 1, text
    assert len(span_exchanges) == 1, text
    assert any("ReusedExchange" in line for line in lines), text


def test_rows_are_picked_by_id_and_date(spark):
    listing = read_table(spark, sf_dir("sf0.001"), "activity_listing")
    ids = sorted({r["activity_id"] for r in listing.collect()})[:3]
    wanted = spark.createDataFrame([(i,) for i in [*ids, ids[0], "nowhere"]], "activity_id string")
    expected = sorted(r for r in listing.collect() if r["activity_id"] in ids)
    assert sorted(selection.by_ids(listing, "activity_id", ids).collect()) == sorted(selection.rows_for(listing, wanted).collect()) == expected
    ranges = [selection.in_date_range(listing, "start_date_local", *days).count() for days in (("2024-03-01", "2024-03-31"), ("01/03/2024", "31/03/2024"), (dt.date(2024, 3, 1), dt.date(2024, 3, 31)))]
    assert len(set(ranges)) == 1 and ranges[0] > 0


def test_scans_prune_columns(spark):
    text = plan_text(ride_jobs.activity_counts(spark, sf_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "power" not in scan and "altitude" not in scan


def test_csv_export_round_trips(spark):
    out = ride_jobs.summarize_rides(spark, sf_dir("sf0.001"))
    direct = ride_jobs.ride_summary(spark, sf_dir("sf0.001"))
    assert sorted(out.collect()) == sorted(direct.collect())
    assert os.environ["TEST_DATA_DIR"]
