"""The Parquet stage: flat pages written once, re-read by every load.

Each write goes to a new version folder ``v=<time>-<id>`` inside the stage
folder, and readers take the newest version. Writing therefore replaces the
stage for every reader without deleting anything, a half-written version is
never read (Spark marks a finished write with ``_SUCCESS``), and files from
an earlier, longer run can never add rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from wikiload.schemas import FLAT_COLUMNS, FLAT_PAGE

ROWS_PER_FILE = 5000
_VERSION = "v="


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Finished versions of a stage folder, oldest first."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return sorted(found)


def new_version(folder: str) -> str:
    """Path for the next version in ``folder``; later ones sort after it."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{folder.rstrip('/')}/{_VERSION}{stamp}-{uuid.uuid4().hex[:8]}"


def write_stage(df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write flat pages as a new version of the stage; return its path.

    No file holds more than ``rows_per_file`` rows.
    """
    target = new_version(folder)
    df.select(*FLAT_COLUMNS).write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(target)
    return target


def read_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The newest finished version of the stage."""
    found = versions(spark, folder)
    if not found:
        raise FileNotFoundError(f"no staged version in {folder}")
    return spark.read.schema(FLAT_PAGE).parquet(f"{folder.rstrip('/')}/{found[-1]}")
