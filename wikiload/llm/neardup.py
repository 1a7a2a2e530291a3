"""Near duplicates: DartMinHash signatures, banded joins and exact checks.

Documents are weighted sets of five-word shingles; a shingle weighs as much as
it occurs. Signatures are cut in bands; documents that agree in a band are
candidates, and those that are similar form classes. How the pairs of a band
are found without comparing all of them is told in ``similar_sets``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiload.llm.dartminhash import signatures
from wikiload.llm.similar_sets import shingles, similar_classes, sketches
from wikiload.llm.words import mix, slices
from wikiload.session import run_dir, write_and_read

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 one of 20 bands of 5 agrees with a chance of 0.9996.
BANDS, BAND_ROWS = 20, 5
_AGAIN = np.uint64(0x9E3779B97F4A7C15)


def _fold(darts: np.ndarray) -> np.ndarray:
    """One hash for each row of a two-dimensional array."""
    out = np.zeros(len(darts), dtype=np.uint64)
    for column in darts.T:
        out = mix(out + column)
    return out.view(np.int64)


def _weighted(texts: pa.Array, words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, and how often each occurs."""
    elements, first = shingles(texts, words)
    return [np.unique(elements[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]


def _occurrences(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """An element for each occurrence: plain sets of these overlap as the weighted sets do."""
    if len(elements) == counts.sum():
        return elements
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    each = np.repeat(elements, counts)
    return np.sort(np.where(nth == 0, each, mix(each + nth.astype(np.uint64) * _AGAIN)))


def _sketch_udf(words: int, bands: int, rows: int):
    @F.arrow_udf("form bigint, keys array<bigint>, size bigint, sketch array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts, 1 << 20):
            sets = _weighted(part, words)
            first = np.concatenate([[0], np.cumsum([len(e) for e, _ in sets])])
            elements, weights = (np.concatenate(x) for x in zip(*sets, strict=True))
            darts = signatures(elements, first, bands * rows, weights.astype(float))
            keys = np.column_stack([_fold(darts[:, i * rows : (i + 1) * rows] + np.uint64(i)) for i in range(bands)])
            sets = [_occurrences(*s) for s in sets]
            forms = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), bands).cast(pa.list_(pa.int64()))
            columns = [pa.array(forms, mask=np.diff(first) == 0), lists, pa.array([len(s) for s in sets], pa.int64()), sketches(sets)]
            parts.append(pa.StructArray.from_arrays(columns, names=["form", "keys", "size", "sketch"]))
        return pa.concat_arrays(parts)

    return sketch


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """The class of near duplicates of every document.

    ``docs`` needs ``doc_id`` (any orderable type) and ``text``. Two documents
    are linked if the weighted Jaccard similarity of their ``words``-word
    shingles is at least ``similarity``; links carry over. Returns one row per
    row of ``docs``: ``doc_id``, ``class_id`` (the least ``doc_id`` of the
    class, null first), ``class_size`` and ``kept``, true for one row of each
    class. Texts without words, null ones too, are alone in their class.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "neardup")
    text = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    sketched = text.select("doc_id", "digest", _sketch_udf(words, bands, band_rows)("text").alias("sketch"))
    rows = write_and_read(sketched.select("doc_id", "digest", "sketch.*", F.monotonically_increasing_id().alias("row")), f"{folder}/rows")
    occurrences = lambda texts: [_occurrences(*s) for s in _weighted(texts, words)]
    roots = similar_classes(text, rows, occurrences, similarity)

    named = rows.join(roots.withColumnRenamed("node", "form"), "form", "left")
    class_ = F.struct(F.coalesce("root", "form").alias("form"), F.when(F.col("form").isNull(), F.col("row")).alias("alone"))
    named = named.select("doc_id", "row", class_.alias("class"))
    classes = named.groupBy("class").agg(F.count("*").alias("class_size"), F.min(F.struct("doc_id", "row")).alias("best"))
    return named.join(classes, "class").select("doc_id", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("kept"))
