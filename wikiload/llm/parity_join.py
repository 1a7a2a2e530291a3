"""Similarity join of texts by parity sketches.

A text is the set of its shingles. Each shingle flips one bit of a sketch, so
two sketches differ in at most as many bits as the sets differ in shingles. A
similarity bounds that number by the sizes of the sets. Sets of about one size
(a band) therefore get sketches of one more 64-bit word than a similar pair may
differ in: such a pair has at least one word in common, and texts are joined on
these words. What a word brings together is verified on the whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiload.llm.similar_sets import parities, shingles, similar_classes, sketches
from wikiload.llm.words import NON_SPACE, mix, slices
from wikiload.session import run_dir, write_and_read

SHINGLE = 3
SIMILARITY = 0.9


#: The largest set of a band has so many times the elements of the smallest.
BAND = 1.4


def band_edges(longest: int) -> np.ndarray:
    """Least sizes of the bands up to ``longest`` elements, and of two more."""
    edges = [1]
    while len(edges) < 4 or edges[-3] <= longest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return np.array(edges)


def join_keys(elements: np.ndarray, first: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, and where each set's begin; similar sets that are not equal share a key.

    Every set has a sketch in its own band, and one in each further band in
    which a larger set may be similar to it.
    """
    sizes = np.diff(first)
    largest = np.floor(sizes / similarity + 1e-6).astype(np.int64)
    edges = band_edges(int(largest.max(initial=1)))
    home = np.searchsorted(edges, sizes, side="right") - 1
    last = np.searchsorted(edges, largest, side="right") - 1
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for further in range(int((last - home).max(initial=0)) + 1):
        band = home + further
        differ = np.floor(2 * (edges[band + 1] - 1) * (1 - similarity) / (1 + similarity) + 1e-6).astype(np.int64)
        words = np.where((sizes > 0) & (band <= last) & (differ > 0), differ + 1, 0)
        sketch, begin = parities(elements, first, words)
        place = np.arange(len(sketch)) - np.repeat(begin[:-1], words)
        keys.append(mix(sketch + mix((np.repeat(band, words) << 32 | place).astype(np.uint64))))
        owners.append(np.repeat(np.arange(len(sizes)), words))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(keys)[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE) -> DataFrame:
    """Groups of texts that are linked by similarity.

    ``docs`` needs ``doc_id`` (any orderable type) and ``text``; other columns
    are ignored. Words are separated by ASCII white space, A-Z count as a-z. A
    text's set has its distinct runs of ``words`` words; a shorter text has one
    element, all of it. Texts whose sets have a Jaccard similarity of at least
    ``similarity`` are linked, and links carry over. Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``,
    the least ``doc_id`` of the group (null only if all are). Null, empty and
    blank texts have an empty set and are alone. An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "parity")

    def distinct(texts: pa.Array) -> list[np.ndarray]:
        elements, first = shingles(texts, words, NON_SPACE)
        return [np.unique(elements[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]

    @F.arrow_udf("size bigint, form bigint, keys array<bigint>, sketch array<bigint>")
    def sketched(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts, 1 << 20):
            sets = distinct(part)
            first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            keys, begin = join_keys(np.concatenate(sets), first, similarity)
            forms = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(keys.view(np.int64)))
            columns = [pa.array(np.diff(first)), pa.array(forms, mask=np.diff(first) == 0), lists, sketches(sets)]
            parts.append(pa.StructArray.from_arrays(columns, names=["size", "form", "keys", "sketch"]))
        return pa.concat_arrays(parts)

    text = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    rows = text.select("doc_id", "digest", sketched("text").alias("s")).select("doc_id", "digest", "s.*", F.monotonically_increasing_id().alias("row"))
    rows = write_and_read(rows, f"{folder}/rows")
    roots = similar_classes(text, rows, distinct, similarity).withColumnRenamed("node", "form")

    named = rows.select("doc_id", "row", "size", "form").join(roots, "form", "left")
    alone = F.when(F.col("form").isNull(), F.col("row"))
    named = named.select("doc_id", "size", F.struct(F.coalesce("root", "form").alias("form"), alone.alias("row")).alias("group"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "group").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
