"""``.zwi`` block files: listing, integrity check, scan and export.

The scan reads files with Spark's ``binaryFile`` source (or takes a table of
``path``, ``modification_time``, ``length``, ``content``) and decodes them
on executors with ``mapInArrow``; each Arrow batch holds at most one input
partition of files (bounded by ``spark.sql.files.maxPartitionBytes``) and
output batches are cut at a fixed row count.

The export numbers rows with :func:`wikiload.operators.blocks.assign_blocks`,
groups them by file number (at most ``pages_per_file`` rows per group) and
has each group write its own file through ``pyarrow.fs``: first under a
temporary name, then moved to the final name, so a retried task never
leaves a partial file.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiload.functions import zwi_codec
from wikiload.session import cut_lineage, file_system
from wikiload.functions.convert import file_name, leading_number
from wikiload.operators.blocks import assign_blocks
from wikiload.schemas import ZWI_RECORD
from wikiload.sources import stage

# The Arrow functions below run in Python workers; pickling this package by
# value lets them run on executors that do not have it installed.
cloudpickle.register_pickle_by_value(sys.modules["wikiload"])

PAGES_PER_FILE = 5000
_OUT_ROWS = 4096
_OUT_CHARS = 1 << 26

INTEGRITY_SCHEMA = "path string, status string, records bigint, big_endian_header boolean, trailing_bytes bigint, no_end_tag boolean"
MANIFEST_SCHEMA = "file_no int, file_name string, pages bigint, bytes bigint"


def read_files(spark: SparkSession, folder: str | list[str], pattern: str = "*") -> DataFrame:
    """Files of one folder or several (not recursive) as ``path``, ``modification_time``,
    ``length`` and ``content``; content is only read when selected."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def block_files(files: DataFrame) -> DataFrame:
    """Only files whose name ends in ``.zwi``."""
    return files.where(file_name(F.col("path")).endswith(".zwi"))


def _checks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        out = {k: [] for k in ("path", "status", "records", "big_endian_header", "trailing_bytes", "no_end_tag")}
        for path, content in zip(paths, contents):
            d = zwi_codec.decode(content or b"")
            out["path"].append(path)
            out["status"].append(d.status)
            out["records"].append(len(d.records) if d.status == "ok" else None)
            out["big_endian_header"].append(d.big_endian_header)
            out["trailing_bytes"].append(d.trailing_bytes)
            out["no_end_tag"].append(d.no_end_tag if d.status == "ok" else False)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [
                    ("path", pa.string()),
                    ("status", pa.string()),
                    ("records", pa.int64()),
                    ("big_endian_header", pa.bool_()),
                    ("trailing_bytes", pa.int64()),
                    ("no_end_tag", pa.bool_()),
                ]
            ),
        )


def check_files(files: DataFrame) -> DataFrame:
    """Framing check of every ``.zwi`` file: status and header details."""
    return block_files(files).select("path", "content").mapInArrow(_checks, INTEGRITY_SCHEMA)


_RECORD_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("file_no", pa.int32()),
        ("page_id", pa.int64()),
        ("title", pa.string()),
        ("revision_id", pa.int64()),
        ("parent_id", pa.int64()),
        ("ts", pa.timestamp("us", tz="UTC")),
        ("sha1", pa.string()),
        ("is_redirect", pa.bool_()),
        ("revision_text", pa.string()),
    ]
)


# Times outside of the years 1 to 9999 don't fit a timestamp and are read as null.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799

# A decoded record with its 1-based place in the file, or a rejected file's
# path and number, with the file's status.
_SCANNED_ARROW = pa.schema([*_RECORD_ARROW, ("status", pa.string()), ("place", pa.int32())])
SCANNED = T.StructType([*ZWI_RECORD.fields, T.StructField("status", T.StringType()), T.StructField("place", T.IntegerType())])


def _scanned_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for path, file_no, content in zip(
            batch.column("path").to_pylist(), batch.column("file_no").to_pylist(), batch.column("content").to_pylist()
        ):
            d = zwi_codec.decode(content or b"")
            if d.status != "ok":
                yield (path, file_no, *[None] * 8, d.status, None)
                continue
            for place, (page_id, title, rev, parent, secs, sha1, text, flag) in enumerate(d.records, 1):
                micros = secs * 1_000_000 if secs is not None and FIRST_SECOND <= secs <= LAST_SECOND else None
                yield path, file_no, page_id, title, rev, parent, micros, sha1, flag, text, "ok", place


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size, by rows and by article text."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pending), schema)], schema=schema)

    pending: list[tuple] = []
    chars = 0
    for row in rows:
        pending.append(row)
        chars += len(row[9] or "")
        if len(pending) >= _OUT_ROWS or chars >= _OUT_CHARS:
            yield batch()
            pending, chars = [], 0
    if pending:
        yield batch()


def _decoder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batched((row for row in _scanned_rows(batches) if row[10] == "ok"), _RECORD_ARROW)


def _scanner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batched(_scanned_rows(batches), _SCANNED_ARROW)


def decode_files(files: DataFrame) -> DataFrame:
    """One row per record of every valid ``.zwi`` file; invalid files give
    no rows (see :func:`check_files` for the reason)."""
    return (
        block_files(files)
        .select("path", leading_number(file_name(F.col("path"))).alias("file_no"), "content")
        .mapInArrow(_decoder, ZWI_RECORD)
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """``.zwi`` files that fail the framing check, with the reason."""
    return check_files(files).where(F.col("status") != "ok").select("path", "status")


def scanned(files: DataFrame) -> DataFrame:
    """Every record of the valid ``.zwi`` files with its ``place`` in the file,
    and one row with its reason per rejected file (see :data:`SCANNED`)."""
    return (
        block_files(files)
        .select("path", leading_number(file_name(F.col("path"))).alias("file_no"), "content")
        .mapInArrow(_scanner, SCANNED)
    )


class Scan(NamedTuple):
    """Decoded records of the valid files, and the rejected files."""

    records: DataFrame
    rejected: DataFrame


def scan_files(files: DataFrame, folder: str) -> Scan:
    """Decode every ``.zwi`` file once, keeping records and rejections.

    A job that needs both the records and the list of rejected files would
    otherwise decompress every file twice. Here each file is decoded once;
    its records (or, for a file failing the framing check, one row with its
    reason) are written as Parquet to ``folder``, a fresh folder of the run,
    and both results are read back from that copy, split on ``status``.
    """
    scanned(files).write.parquet(folder)
    back = files.sparkSession.read.schema(SCANNED).parquet(folder)
    records = back.where(F.col("status") == "ok").drop("status", "place")
    rejected = back.where(F.col("status") != "ok").select("path", "status")
    return Scan(records, rejected)


def current_folder(spark: SparkSession, folder: str) -> str:
    """``folder``, or its newest version if it was written with ``replace``
    (see :func:`write_zwi`)."""
    versions = stage.versions(spark, folder)
    return f"{folder.rstrip('/')}/{versions[-1]}" if versions else folder


def current_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.zwi`` files of ``folder`` (see :func:`current_folder`)."""
    return read_files(spark, current_folder(spark, folder), "*.zwi")


def read_zwi(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records of the current ``.zwi`` files in ``folder``."""
    return decode_files(current_files(spark, folder))


# --- export -------------------------------------------------------------------


def existing_block_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of ``.zwi`` files already in ``folder`` (driver-side listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().endswith(".zwi")]


def encodable(rows: DataFrame) -> DataFrame:
    """Rows that can be encoded: page_id, revision_id and ts are set."""
    return rows.where(F.col("page_id").isNotNull() & F.col("revision_id").isNotNull() & F.col("ts").isNotNull())


def unencodable(rows: DataFrame) -> DataFrame:
    """Rows refused by the encoder, which has no null for these fields."""
    return rows.where(F.col("page_id").isNull() | F.col("revision_id").isNull() | F.col("ts").isNull())


def _file_writer(folder: str | dict[str, str]):
    """Writes a group of numbered rows to ``folder``, or to that of the group's ``dump``."""

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        file_no = table.column("file_no")[0].as_py()
        micros = table.column("ts").cast(pa.timestamp("us", tz="UTC")).cast(pa.int64()).to_pylist()
        secs = [m // 1_000_000 for m in micros]
        records = zip(
            table.column("page_id").to_pylist(),
            table.column("title").to_pylist(),
            table.column("revision_id").to_pylist(),
            table.column("parent_id").to_pylist(),
            secs,
            table.column("sha1").to_pylist(),
            table.column("revision_text").to_pylist(),
            table.column("is_redirect").to_pylist(),
        )
        data = zwi_codec.encode_file(records)
        name = f"{file_no:07d}.zwi"
        fs, base = file_system(folder if isinstance(folder, str) else folder[table.column("dump")[0].as_py()])
        final = f"{base.rstrip('/')}/{name}"
        temp = f"{base.rstrip('/')}/.{name}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(temp) as out:
            out.write(data)
        fs.move(temp, final)
        return pa.table(
            {
                "file_no": pa.array([file_no], pa.int32()),
                "file_name": pa.array([name]),
                "pages": pa.array([table.num_rows], pa.int64()),
                "bytes": pa.array([len(data)], pa.int64()),
            }
        )

    return write


_ENCODED = ["page_id", "title", "revision_id", "parent_id", "ts", "sha1", "revision_text", "is_redirect"]


def write_zwi(
    rows: DataFrame,
    folder: str,
    pages_per_file: int = PAGES_PER_FILE,
    replace: bool = False,
    order: Sequence[str] = ("page_id", "revision_id"),
) -> DataFrame:
    """Write flat pages as numbered ``.zwi`` files in ``folder``.

    Rows are numbered from 1 in the ``order`` of these columns; row ``n`` goes
    to file ``(n - 1) div pages_per_file + 1``. Rows that cannot be encoded are
    left out (see :func:`unencodable`). A folder that holds ``.zwi`` files is
    refused. With ``replace`` the files go to a new version folder inside
    ``folder`` instead, which :func:`read_zwi` takes from then on: nothing is
    deleted, no file of an earlier, longer run is read again, and readers keep
    the old files until the new ones are complete. Returns the materialised
    manifest, one row per file written; zero rows write nothing.
    """
    spark = rows.sparkSession
    if not replace and (existing_block_files(spark, folder) or stage.versions(spark, folder)):
        raise FileExistsError(f"{folder} already holds .zwi files; pass replace=True to replace them")
    out = stage.new_version(folder) if replace else folder
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    numbered = assign_blocks(encodable(rows), pages_per_file, order=order)
    manifest = cut_lineage(numbered.select("n", "file_no", *_ENCODED).groupBy("file_no").applyInArrow(_file_writer(out), MANIFEST_SCHEMA))
    if replace:
        store.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")).close()
    return manifest


def write_zwi_folders(rows: DataFrame, folders: dict[str, str], pages_per_file: int = PAGES_PER_FILE, order: Sequence[str] = ("seq",)) -> dict[str, str]:
    """:func:`write_zwi` with ``replace`` for many folders at once.

    The rows of each ``dump`` are numbered from 1 and go to the dump's folder in
    ``folders``; a dump without rows replaces its folder's files by none. The
    number of jobs is the same for any number of folders. Returns the new
    version folder of each dump.
    """
    spark = rows.sparkSession
    versions = {dump: stage.new_version(folder) for dump, folder in folders.items()}
    places = [stage._fs(spark, version) for version in versions.values()]
    for store, path in places:
        store.mkdirs(path)
    numbered = assign_blocks(encodable(rows), pages_per_file, order=("dump", *order))
    first = numbered.groupBy("dump").agg(F.min("n").alias("first"))  # a row for each folder
    numbered = numbered.join(F.broadcast(first), "dump").withColumn("n", F.col("n") - F.col("first") + 1)
    numbered = numbered.withColumn("file_no", (F.floor((F.col("n") - 1) / pages_per_file) + 1).cast("int"))
    cut_lineage(numbered.select("dump", "n", "file_no", *_ENCODED).groupBy("dump", "file_no").applyInArrow(_file_writer(versions), MANIFEST_SCHEMA))
    for store, path in places:
        store.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")).close()
    return versions
