"""Session helpers and the shared working folder.

Jobs that write intermediate or final tables put them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage
(HDFS, S3, ...); the library never falls back to a machine-local folder there.
On a ``local`` master with no setting, a fresh folder under the system temp
directory is created and registered for this session only.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "velotrail", shuffle_partitions: int = 8,
                  extra_conf: dict | None = None) -> SparkSession:
    """A session with the settings the library is tested with.

    AQE is on so joins and shuffle partition counts adapt at run time, the UI is
    off, and the session time zone is UTC so timestamp-with-zone parsing is stable.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach")
    folder = tempfile.mkdtemp(prefix="velotrail-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/velotrail-runs/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"
