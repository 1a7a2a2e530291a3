"""Exact duplicates by composable polynomial fingerprints.

White space is ignored: texts are equal when they are identical without it.
Each text gets a polynomial fingerprint (two 31-bit moduli and the length).
Fingerprints of neighbouring pieces combine into the fingerprint of the whole
by shifting one by the length of the other, so a huge text is hashed in
pieces by many tasks. Rows are then sorted by fingerprint; a task reads its
rows as a stream and compares equal fingerprints chunk by chunk, so a
collision never merges different texts. The document id is the last sort key:
a group of copies of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiload.llm.words import NON_SPACE, SPACES, text_bytes
from wikiload.session import run_dir, write_and_read

MODULUS = (1 << 31) - 1
BASES = (1_103_515_245, 747_796_405)
PRINT = T.StructType().add("size", "long").add("a", "long").add("b", "long")
#: Texts of more code points than this are hashed in pieces by several tasks.
PIECE_CHARS = 4_000_000
CHUNK = 1 << 16
#: Bytes hashed in one array step; each worker keeps four numbers for each of them.
BLOCK = 1 << 17


@cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, by repeated doubling."""

    def powers(b: int) -> np.ndarray:
        out = np.ones(1, dtype=np.uint64)
        while len(out) <= BLOCK:
            out = np.concatenate([out, out * np.uint64(pow(b, len(out), MODULUS)) % np.uint64(MODULUS)])
        return out[: BLOCK + 1].copy()

    return powers(base), powers(pow(base, -1, MODULUS))


def combine(left: tuple[int, int, int], right: tuple[int, int, int]) -> tuple[int, int, int]:
    """Fingerprint of two neighbouring pieces of text from those of the pieces."""
    size = left[0]
    shifted = (l + r * pow(base, size, MODULUS) for l, r, base in zip(left[1:], right[1:], BASES, strict=True))
    return (size + right[0], *(x % MODULUS for x in shifted))


def fingerprints(texts: pa.Array) -> list[tuple[int, int, int]]:
    """(length in bytes, hash, hash) of each text without its white space."""
    data, offsets = text_bytes(texts)
    out = [(0, 0, 0)] * len(texts)
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK]
        inside = NON_SPACE[part]
        kept = np.concatenate([[0], np.cumsum(inside)])
        first = int(np.searchsorted(offsets, at, side="right")) - 1
        last = int(np.searchsorted(offsets, at + len(part), side="left"))
        edges = kept[np.clip(offsets[first : last + 1] - at, 0, len(part))]
        solid = part[inside].astype(np.uint64) + np.uint64(1)
        hashes = []
        for base in BASES:
            powers, inverses = _powers(base)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(solid * powers[: len(solid)])])
            hashes.append((sums[edges[1:]] - sums[edges[:-1]]) % np.uint64(MODULUS) * inverses[edges[:-1]] % np.uint64(MODULUS))
        for i, piece in enumerate(zip(np.diff(edges).tolist(), *(h.tolist() for h in hashes), strict=True), first):
            if piece[0]:
                out[i] = combine(out[i], piece) if out[i][0] else piece
    return out


def _as_struct(prints: list[tuple[int, int, int]]) -> pa.Array:
    columns = np.array(prints, dtype=np.int64).reshape(-1, 3)
    return pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(3)], names=["size", "a", "b"])


@F.arrow_udf(PRINT)
def _fingerprint(texts: pa.Array) -> pa.Array:
    return _as_struct(fingerprints(texts))


@F.arrow_udf(PRINT)
def _combined(pieces: pa.Array) -> pa.Array:
    wholes = []
    for row in pieces.to_pylist():
        whole = (0, 0, 0)
        for piece in row:
            whole = combine(whole, tuple(piece["print"].values()))
        wholes.append(whole)
    return _as_struct(wholes)


def with_fingerprints(docs: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``print`` of every document."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    huge = docs.where(F.length("text") > piece_chars).withColumn("digest", F.xxhash64("text"))
    places = F.sequence(F.lit(0), ((F.length("text") - 1) / piece_chars).cast("int"))
    pieces = (
        huge.select("digest", F.length("text").alias("chars"), F.posexplode(F.transform(places, lambda i: F.substring("text", i * piece_chars + 1, F.lit(piece_chars)))).alias("n", "piece"))
        .repartition("digest", "n")
        .select("digest", "chars", "n", _fingerprint("piece").alias("print"))
        .dropDuplicates(["digest", "chars", "n"])
        .groupBy("digest", "chars")
        .agg(F.sort_array(F.collect_list(F.struct("n", "print"))).alias("pieces"))
        .select("digest", "chars", _combined("pieces").alias("print"))
    )
    whole = huge.withColumn("chars", F.length("text")).join(pieces, ["digest", "chars"]).select("doc_id", "text", "print")
    return docs.where(F.length("text") <= piece_chars).withColumn("print", _fingerprint("text")).unionByName(whole)


def same_bytes(a: bytes, b: bytes) -> bool:
    """Compare chunk by chunk, stopping at the first difference."""
    if len(a) != len(b):
        return False
    a, b = memoryview(a), memoryview(b)
    return all(a[i : i + CHUNK] == b[i : i + CHUNK] for i in range(0, len(a), CHUNK))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the text of each row; rows come sorted by fingerprint.

    Only the distinct texts of the current fingerprint are held, one but for
    collisions. A new text is named by its SHA-256; copies take that name
    after the comparison.
    """
    current, known = None, []
    for batch in batches:
        digests = []
        prints = zip(*(f.to_pylist() for f in batch.column("print").flatten()), strict=True)
        for print_, text in zip(prints, batch.column("text"), strict=True):
            if print_ != current:
                current, known = print_, []
            solid = text.as_buffer().to_pybytes().translate(None, SPACES)
            digest = next((d for other, d in known if same_bytes(solid, other)), None)
            if digest is None:
                digest = hashlib.sha256(solid).hexdigest()
                known.append((solid, digest))
            digests.append(digest)
        chars = pc.utf8_length(batch.column("text")).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), chars, pa.array(digests, pa.string())], names=["doc_id", "chars", "digest"])


def exact_duplicates(docs: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Which documents have equal texts, and which of them stays.

    ``docs`` needs ``doc_id`` (any orderable type) and ``text``; other columns
    are ignored. Returns one row per row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``digest`` (SHA-256 of the text without white
    space). The row with the most code points stays, then the smallest
    ``doc_id`` (null first); of rows alike in both, one. Null, empty and blank
    texts are equal to each other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType
    found = (
        with_fingerprints(docs, piece_chars)
        .repartitionByRange("print", "doc_id")
        .sortWithinPartitions("print")
        .mapInArrow(_confirm, T.StructType().add("doc_id", id_type).add("chars", "long").add("digest", "string"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    rows = write_and_read(found, run_dir(spark, "exact"))
    order = F.struct((-F.col("chars")).alias("less"), "doc_id", "row")
    groups = rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
    return rows.join(groups, "digest").select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest")
