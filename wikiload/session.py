"""Session-level helpers: input tables and the shared work folder.

Jobs that must materialise data (a staged table, block files, load
progress, streaming checkpoints) write under the cluster's shared
checkpoint folder, named by ``spark.checkpoint.dir``. Each job run takes a
fresh sub-folder, so no run ever touches another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the running context, else from ``spark.checkpoint.dir``. A
    local-mode session with neither gets a fresh folder of its own, as the
    driver is then the only machine; on a cluster the setting is required,
    because every executor must see the same folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wikiload-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (see :func:`shared_dir`)."""
    shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/wikiload/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    A reliable checkpoint survives executor loss, unlike a local one, and
    stops a long plan from being recomputed by every later action.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a fresh run folder) and read it back.

    Like :func:`cut_lineage` this ends the plan and survives executor loss,
    but later readers get Parquet's column (and nested-field) pruning: a
    job that scans the copy several times for small outputs reads only the
    columns each output needs, not every page's full text. The shuffle
    files of the write are removed at its end, as only the copy is read on; a
    job of many steps would else keep those of all its steps on disk. For the
    same reason the copy is packed more tightly than by default.
    """
    spark = df.sparkSession
    before = spark.conf.get(_REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLE_FILES, before)
    return spark.read.parquet(path)


def file_system(uri: str):
    """Arrow file system and path of a file, for tasks that write or read raw bytes."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)
