"""Reading the landed tables and normalising them.

Sample tables come from many devices, so the readers here select columns by
name, cast them to the declared types, turn NaN into SQL NULL and drop exact
repeats of a record. Nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from velotrail.constants import SAMPLE_KEY_COLUMNS, SENSOR_COLUMNS
from velotrail.session import table_path


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail before any work if ``df`` lacks one of ``columns``; returns ``df`` unchanged."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(base, name))


def version_of(spark: SparkSession, base: str, names: Sequence[str]) -> str:
    """A name for the files that the tables consist of now; it changes when one is added, replaced or removed.

    Only the listing of the files is read.
    """
    def listed(name: str) -> DataFrame:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(base, name))
        return files.select(F.xxhash64(F.lit(name), F.element_at(F.split("path", "/"), -1), "length", "modificationTime").cast("decimal(20,0)").alias("h"))

    total = reduce(DataFrame.unionAll, map(listed, names)).agg(F.count("*"), F.sum("h")).first()
    return f"{crc32(str(tuple(total)).encode()):08x}"


def nan_as_null(c: Column) -> Column:
    """NULL where ``c`` is NaN; otherwise ``c``."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nulls_for_nans(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns (all of them by default)."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = [c for c in (columns or df.columns) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: nan_as_null(F.col(c)) for c in targets})


def conform_samples(df: DataFrame, sensors: Sequence[tuple[str, str]] = SENSOR_COLUMNS) -> DataFrame:
    """Key and sensor columns by name with declared types; absent sensors become typed NULLs.

    NaN becomes NULL. Extra columns are dropped.
    """
    cols = []
    for name, dtype in (*SAMPLE_KEY_COLUMNS, *sensors):
        if name in df.columns:
            c = F.col(name).cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        if dtype == "double":
            c = nan_as_null(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def distinct_records(samples: DataFrame, keys: Sequence[str] = ("activity_id", "seq")) -> DataFrame:
    """One row per record key. Repeated rows with equal keys are exact copies, so any one is kept.

    The hash aggregate is partial: copies collapse on the map side before the shuffle.
    """
    return samples.dropDuplicates(list(keys))


def read_samples(spark: SparkSession, base: str, name: str = "ride_samples") -> DataFrame:
    """The recorded sample table, typed, NaN as NULL, repeats kept."""
    return conform_samples(read_table(spark, base, name))
