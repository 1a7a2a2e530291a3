"""Declared schemas of every table the library reads or writes.

Nothing is inferred: the XML reader, the block-file decoder and the log
parser all work against these declarations, so a dump or log that grows
new elements or keys never changes the shape of the output.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Revision fields as they appear in the dump, every scalar kept as text.
RAW_REVISION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("parentid", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("sha1", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# A page element as parsed from XML. Only declared elements are read; the
# contributor subtree, namespace, model and format are skipped.
RAW_PAGE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("is_redirect", T.StringType()),
        T.StructField("redirect", T.StructType([T.StructField("_title", T.StringType())])),
        T.StructField("revision", T.ArrayType(RAW_REVISION)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

RAW_PAGE_COLUMNS = [f.name for f in RAW_PAGE.fields]

TYPED_REVISION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parentid", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("sha1", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# The eight staged columns of a flat page, in staging order.
FLAT_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("revision_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sha1", T.StringType()),
        T.StructField("is_redirect", T.BooleanType()),
        T.StructField("revision_text", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

FLAT_COLUMNS = [f.name for f in FLAT_PAGE.fields]

# The target table `wiki_pages`: 32-bit ids, zoneless time, non-null flag.
TARGET_PAGE = T.StructType(
    [
        T.StructField("page_id", T.IntegerType()),
        T.StructField("revision_id", T.IntegerType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("sha1", T.StringType()),
        T.StructField("is_redirect", T.BooleanType()),
        T.StructField("revision_text", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# One decoded record of a `.zwi` block file, with the file it came from.
ZWI_RECORD = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_no", T.IntegerType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("revision_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("sha1", T.StringType()),
        T.StructField("is_redirect", T.BooleanType()),
        T.StructField("revision_text", T.StringType()),
    ]
)

# A load-log sample as logged by the loader.
LOG_SAMPLE = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("pages_ps", T.DoubleType()),
        T.StructField("tot_ps", T.DoubleType()),
        T.StructField("total_pages", T.LongType()),
        T.StructField("cycle_pages", T.LongType()),
        T.StructField("queue_length", T.LongType()),
    ]
)

# A completion event: one committed insert batch.
COMPLETION_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("worker", T.IntegerType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("pages", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Completion of one loaded chunk, as emitted by the loaders in this library.
CHUNK_COMPLETION = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("pages", T.LongType()),
    ]
)
