"""Texts of many page versions, with common parts kept only once.

A text is cut where a hash of the last bytes is the highest of all within reach.
So a cut depends on the text close by only, and an edit changes just the chunks
around it. Cuts lie between characters, and all but the first and last chunk are
longer than the reach. A chunk is stored once for all pages, wikis and dates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiload.session import write_and_read
from wikiload.sources import stage

#: A chunk has about twice as many bytes.
REACH = 512
#: Bytes that are hashed together.
WIDTH = 16
#: Bytes of a text that are looked at in one go.
BLOCK = 1 << 20
KEY = ["wiki", "page_id", "valid_from"]
CHUNKS = "digest binary, size long, text string, owner struct<valid_from: date, wiki: string, page_id: long>"
VERSIONS = "wiki string, page_id long, valid_from date, digests array<binary>"


def _window_max(values: np.ndarray, width: int) -> np.ndarray:
    """The highest of every ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values = np.maximum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.maximum(values[: len(values) - rest], values[rest:])


def cut_places(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Where the chunks of a UTF-8 text end, but for the last."""
    found = [np.empty(0, np.int64)]
    for start in range(0, len(data), BLOCK):
        stop = min(start + BLOCK, len(data))
        low, high = max(0, start - reach - WIDTH), min(len(data), stop + reach + 1)
        part = np.concatenate([np.zeros(WIDTH - 1, np.uint8), data[low:high]]).astype(np.uint64)
        marks = np.zeros(high - low, np.uint64)
        for i in range(WIDTH):
            marks = marks * np.uint64(0x100000001B3) + part[i : i + len(marks)]
        marks = (marks ^ (marks >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        marks[-1] = 0
        marks[:-1][(data[low + 1 : high] & 0xC0) == 0x80] = 0  # the next byte goes on with a character
        edge = np.zeros(reach, np.uint64)
        around = _window_max(np.concatenate([edge, marks, edge]), reach)
        highest = (marks > around[: len(marks)]) & (marks > around[reach + 1 : reach + 1 + len(marks)])
        found.append(np.flatnonzero(highest[start - low : stop - low]) + start + 1)
    return np.concatenate(found)


def cut(reach: int = REACH):
    """A function of a text column that gives the array of its chunks: none for '', null for null."""

    @F.arrow_udf("array<string>")
    def chunks(texts: pa.Array) -> pa.Array:
        ends, counts, parts = [], [], []
        for text in texts.cast(pa.large_binary()):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            places = np.append(cut_places(data, reach), len(data)) if len(data) else np.empty(0, np.int64)
            ends.append(np.diff(places, prepend=0))
            counts.append(len(places))
            parts.append(data)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(ends))]).astype(np.int64)
        values = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(parts)))
        first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(first), values.cast(pa.string()), mask=texts.is_null())

    return chunks


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All finished parts in ``folder``."""
    parts = [f"{folder}/{name}" for name in stage.versions(spark, folder)]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def add_versions(versions: DataFrame, folder: str, reach: int = REACH) -> None:
    """Add page versions (:data:`KEY` and ``revision_text``) to the store in ``folder``.

    Only chunks that the store lacks are written, and nothing stored is
    rewritten. Versions that it has already are skipped, so a call that was cut
    off can be repeated. Versions should be added by ``valid_from``: a chunk
    belongs to the first of those it came with.
    """
    spark = versions.sparkSession
    new = versions.join(_read(spark, f"{folder}/versions", VERSIONS).select(*KEY), KEY, "left_anti")
    work = stage.new_version(f"{folder}/cut")
    texts = write_and_read(new.select(*KEY, cut(reach)("revision_text").alias("texts")), work)
    owner = F.struct("valid_from", "wiki", "page_id").alias("owner")
    found = texts.select(owner, F.explode("texts").alias("text")).select("owner", "text", F.unhex(F.sha2("text", 256)).alias("digest"))
    # Equal chunks are reduced to one before they are shuffled.
    once = found.groupBy("digest").agg(F.octet_length(F.min("text")).cast("long").alias("size"), F.min("text").alias("text"), F.min("owner").alias("owner"))
    stored = _read(spark, f"{folder}/chunks", CHUNKS).select("digest")
    once.join(stored, "digest", "left_anti").write.parquet(stage.new_version(f"{folder}/chunks"))
    digests = F.transform("texts", lambda text: F.unhex(F.sha2(text, 256)))
    texts.select(*KEY, digests.alias("digests")).write.parquet(stage.new_version(f"{folder}/versions"))


def read_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version with its text put together again.

    Columns: :data:`KEY`, ``revision_text``, ``text_bytes``, ``chunks`` (their
    number) and ``new_bytes``, the size of the chunks that came with it.
    """
    chunks = _read(spark, f"{folder}/chunks", CHUNKS)
    versions = _read(spark, f"{folder}/versions", VERSIONS)
    places = versions.select(*KEY, F.posexplode("digests").alias("place", "digest"))
    joined = places.join(chunks.select("digest", "size", "text"), "digest")
    whole = joined.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("parts"), F.sum("size").alias("text_bytes"))
    owned = chunks.groupBy("owner").agg(F.sum("size").alias("new_bytes")).select("owner.*", "new_bytes")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    text = F.when(F.col("digests").isNotNull(), F.coalesce(F.array_join("parts.text", ""), F.lit("")))
    count = F.when(F.col("digests").isNotNull(), F.size("digests")).otherwise(0).cast("long")
    return (
        versions.join(whole, KEY, "left")
        .join(owned, KEY, "left")
        .select(*KEY, text.alias("revision_text"), number("text_bytes"), count.alias("chunks"), number("new_bytes"))
    )


def bytes_saved(versions: DataFrame) -> DataFrame:
    """Per wiki and date, the bytes of its texts and how many of them were stored before."""
    total = F.sum("text_bytes")
    return versions.groupBy("wiki", "valid_from").agg(total.alias("text_bytes"), (total - F.sum("new_bytes")).alias("saved_bytes"))
