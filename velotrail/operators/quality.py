"""Data quality checks over sample tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from velotrail.constants import REQUIRED_SAMPLE_COLUMNS, SENSOR_COLUMNS
from velotrail.sources.tables import require_columns

QUALITY_REQUIRED = ("distance", "altitude")


def quality_report(df: DataFrame, columns: Sequence[str] = tuple(n for n, _ in SENSOR_COLUMNS),
                   required: Sequence[str] = QUALITY_REQUIRED, strict: bool = False,
                   strict_columns: Sequence[str] = REQUIRED_SAMPLE_COLUMNS) -> DataFrame:
    """One row per column: rows, NULL cells, NaN cells (not counted as NULL) and infinite cells.

    A single aggregate computes every count; ``stack`` turns the one wide row into
    one row per column. In strict mode a missing required column fails the job
    before it reads anything; otherwise an absent column reports every cell NULL.
    """
    if strict:
        require_columns(df, strict_columns, "samples")
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        if c not in fields:
            aggs += [F.count(F.lit(1)).alias(f"__n{i}"), F.lit(0).cast("bigint").alias(f"__nan{i}"),
                     F.lit(0).cast("bigint").alias(f"__inf{i}")]
            continue
        col = F.col(c)
        floating = isinstance(fields[c], (DoubleType, FloatType))
        nan = F.count_if(F.isnan(col)) if floating else F.lit(0).cast("bigint")
        inf = (F.count_if(col.isin(float("inf"), float("-inf"))) if floating else F.lit(0).cast("bigint"))
        aggs += [F.count_if(col.isNull()).alias(f"__n{i}"), nan.alias(f"__nan{i}"), inf.alias(f"__inf{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `__n{i}`, `__nan{i}`, `__inf{i}`, {'true' if c in required else 'false'}"
        for i, c in enumerate(columns))
    long = wide.selectExpr(
        "__rows AS row_count",
        f"stack({len(columns)}, {parts}) AS (column, nulls, nans, infinites, required)")
    return long.select(
        "column", F.col("row_count").cast("bigint").alias("row_count"), F.col("nulls").cast("bigint"),
        F.col("nans").cast("bigint"), F.col("infinites").cast("bigint"), F.col("required").cast("boolean"))


def assert_finite(df: DataFrame, columns: Sequence[str], what: str) -> DataFrame:
    """Fail the query at run time if any of ``columns`` holds NaN or an infinity."""
    checks = {}
    for c in columns:
        bad = F.isnan(F.col(c)) | F.col(c).isin(float("inf"), float("-inf"))
        checks[c] = F.when(bad, F.raise_error(F.lit(f"{what}: NaN or infinite value in {c}"))).otherwise(F.col(c))
    return df.withColumns(checks)
