"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrail.session import new_run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor costs the running stage only, and whatever reads
    the table several times does not compute it again. The shuffle files behind the table go
    once it is written.
    """
    spark = frame.sparkSession
    path, before = new_run_dir(spark, job), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def small_batches(frame: DataFrame) -> None:
    """From now on, the session of ``frame`` hands Python 8 MB of rows at a time, so that long texts don't pile up in a task."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with columns ``c0``, ``c1``, ..., so that no name of theirs clashes with a working column."""
    return docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))


def named(docs: DataFrame, without: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``numbered(docs)`` under their own names again, but for those in ``without``."""
    return [F.col(f"c{k}").alias(name) for k, name in enumerate(docs.columns) if name not in without]
