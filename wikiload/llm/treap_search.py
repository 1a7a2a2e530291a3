"""Ranked search for the words of many items in all documents.

Tasks cut their documents in blocks and put the words that items ask for in a
grid of terms and documents. A compressed quadtree (K2-treap) holds the grid:
every cell knows which of its quarters are filled and the greatest impact in
it. An item follows the paths of all its terms at once, from the whole block
to ever shorter ranges of documents, and always takes the ranges first that
may hold the best scores. Ranges that can't reach the best ``k`` any more are
never opened. Only the best of each block are sent on and merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiload.llm.words import slices, word_hashes
from wikiload.session import run_dir, write_and_read

#: A block ends after so many documents or filled points of the grid.
BLOCK_DOCS, BLOCK_POINTS = 1 << 14, 1 << 20
#: Ranges of documents that an item opens at once.
WIDTH = 256
#: Terms of all items that a task holds at once; more items are searched for in several passes.
PASS_TERMS = 1_000_000
#: A term's impact is below this, whatever its frequency.
SCALE = 1_000_000
_FILLED = np.array([bin(i).count("1") for i in range(16)], dtype=np.int64)


@dataclass(frozen=True)
class Treap:
    """Cells from the whole grid to its points, parents before their quarters.

    Bit q of ``quarters`` tells whether quarter q is filled; the filled ones
    follow each other from ``first`` on. The last cell is empty and stands for
    every quarter that is not filled.
    """

    height: int
    quarters: np.ndarray
    first: np.ndarray
    best: np.ndarray


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a 0 between all bits."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


def build(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, height: int) -> Treap:
    """Treap of a grid with ``2**height`` rows and columns; no point is given twice."""
    codes = _spread(rows) << 1 | _spread(columns)
    order = np.argsort(codes)
    codes, best = codes[order], impacts[order]
    quarters, first, maxima = [np.zeros(len(codes), np.uint8)], [np.zeros(len(codes), np.int64)], [best]
    for _ in range(height):
        above = codes >> 2
        begin = np.flatnonzero(np.append(True, above[1:] != above[:-1])) if len(codes) else np.empty(0, np.int64)
        bits = np.left_shift(1, codes & 3).astype(np.uint8)
        codes, best = above[begin], np.maximum.reduceat(best, begin) if len(begin) else best
        quarters.append(np.bitwise_or.reduceat(bits, begin) if len(begin) else bits)
        first.append(begin)
        maxima.append(best)
    sizes = [len(x) for x in maxima[::-1]]
    below = np.cumsum(sizes)
    places = [f + b for f, b in zip(first[::-1], below, strict=True)]
    return Treap(height, np.concatenate([*quarters[::-1], [0]]).astype(np.int64), np.concatenate([*places, [0]]), np.concatenate([*maxima[::-1], [0]]))


def search(treap: Treap, columns: int, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the first ``columns`` columns that reach ``least``, and their scores; lower columns first among equals.

    A column's score is the sum of ``weights`` times its impacts in ``rows``.
    """
    empty = len(treap.best) - 1
    keys = np.empty(0, np.int64)  # the score, then the column from the last to the first, in one number
    least = least * columns
    level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
    cells = np.zeros((1, len(rows)), np.int64)
    bound = np.array([np.iinfo(np.int64).max]) if empty else np.empty(0, np.int64)
    while len(bound):
        if len(bound) > WIDTH:
            order = np.argpartition(-bound, WIDTH)
            now, later = order[:WIDTH], order[WIDTH:]
        else:
            now, later = np.arange(len(bound)), np.empty(0, np.int64)
        down = treap.height - 1 - level[now]
        filled, first = treap.quarters[cells[now]], treap.first[cells[now]]
        row_bit = rows >> down[:, None] & 1
        opened = []
        for half in (0, 1):
            quarter = row_bit << 1 | half
            inside = filled >> quarter & 1
            child = np.where(inside, first + _FILLED[filled & ((1 << quarter) - 1)], empty)
            start = column[now] + (half << down)
            opened.append((level[now] + 1, start, child, treap.best[child] @ weights * columns + (columns - 1 - start)))
        new = [np.concatenate(x) for x in zip(*opened, strict=True)]
        new = [x[new[3] >= least] for x in new]
        done = new[0] == treap.height
        if done.any():
            keys = np.sort(np.concatenate([keys, new[3][done]]))[::-1][:k]
            least = max(least, int(keys[-1])) if len(keys) == k else least
        level, column, cells, bound = (np.concatenate([old[later], x[~done]]) for old, x in zip((level, column, cells, bound), new, strict=True))
        near = bound >= least
        level, column, cells, bound = level[near], column[near], cells[near], bound[near]
    return columns - 1 - keys % columns, keys // columns


@dataclass(frozen=True)
class Queries:
    """Items as rows of the grid: item i asks for ``rows[first[i]:first[i + 1]]``.

    ``terms`` has the sorted hash of each row's term; ``weights`` belongs to the rows.
    """

    items: np.ndarray
    first: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; then text, row and number of occurrences of each known term."""
    hashes, first = word_hashes(texts)
    at = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
    known = np.flatnonzero(terms[at] == hashes) if len(terms) else np.empty(0, np.int64)
    owner = np.searchsorted(first, known, side="right") - 1
    pairs, times = np.unique(owner * max(1, len(terms)) + at[known], return_counts=True)
    return np.diff(first), pairs // max(1, len(terms)), pairs % max(1, len(terms)), times


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words of all documents, and documents that hold each term."""
    held = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(held.value) + 2, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                sizes, _, rows, _ = _occurrences(part, held.value)
                found[:-2] += np.bincount(rows, minlength=len(found) - 2)
                found[-2:] += (np.count_nonzero(sizes), sizes.sum())
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(len(terms) + 2, dtype=np.int64)
    sums[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def _best(docs: DataFrame, queries: Queries, documents: int, words: int, k: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score`` of at least the ``k`` best documents of each item."""
    held = docs.sparkSession.sparkContext.broadcast(queries)
    id_type = docs.schema["doc_id"].dataType
    heaviest = np.add.reduceat(queries.weights[queries.rows], queries.first[:-1]).max() * SCALE if len(queries.rows) else 1
    block_docs = int(min(BLOCK_DOCS, 1 << int(np.log2((1 << 62) / heaviest))))  # a score and a column fit in 63 bits

    def searched(ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]], least: np.ndarray) -> pa.RecordBatch:
        ids = pa.concat_arrays(ids)
        order = pc.sort_indices(ids, null_placement="at_start").to_numpy()
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        sizes, owner, rows, times = (np.concatenate(x) for x in zip(*parts, strict=True))
        mass = 100 - 50 + 50 * sizes[owner] * documents // words if words else owner
        impacts = 1_000_000_000 * times // (1000 * times + 20 * mass)
        asked = held.value
        height = max(1, int(max(len(order), len(asked.terms)) - 1).bit_length())
        spaced = height - max(0, int(len(asked.terms) - 1).bit_length())  # so that a cell soon holds a single term
        treap = build(rows << spaced, place[owner], impacts, height)
        items, found, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, item in enumerate(asked.items):
            mine = asked.rows[asked.first[i] : asked.first[i + 1]]
            columns, score = search(treap, len(order), mine << spaced, asked.weights[mine], k, least[i])
            if len(score) == k:
                least[i] = max(least[i], score[-1])
            items.append(np.full(len(score), item))
            found.append(columns)
            scores.append(score)
        chosen = ids.take(pa.array(order[np.concatenate(found)]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(items)), chosen, pa.array(np.concatenate(scores))], names=["item", "doc_id", "score"])

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(held.value.items), dtype=np.int64)  # only better scores than those of earlier blocks count
        ids, parts, docs_, points = [], [], 0, 0
        for batch in batches:
            at = 0
            for part in slices(batch.column(1), 1 << 20):
                for begin in range(0, len(part), block_docs):
                    texts = part.slice(begin, block_docs)
                    if docs_ + len(texts) > block_docs or points > BLOCK_POINTS:
                        yield searched(ids, parts, least)
                        ids, parts, docs_, points = [], [], 0, 0
                    sizes, owner, rows, times = _occurrences(texts, held.value.terms)
                    ids.append(batch.column(0).slice(at, len(texts)))
                    parts.append((sizes, owner + docs_, rows, times))
                    at, docs_, points = at + len(texts), docs_ + len(texts), points + len(rows)
        if ids:
            yield searched(ids, parts, least)

    return docs.select("doc_id", "text").mapInArrow(search_blocks, T.StructType().add("item", "long").add("doc_id", id_type).add("score", "long"))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _terms(texts: pa.Array) -> pa.Array:
    rows = [np.empty(0, np.int64)]
    for part in slices(texts):
        hashes, first = word_hashes(part)
        rows += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.array(rows[1:], pa.list_(pa.int64()))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``k`` documents that fit each item's words best.

    ``docs`` needs ``doc_id`` (a number or string) and ``text``, ``items`` needs
    ``item_id`` and ``text``; other columns are ignored. Words are runs of
    ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
    Rare words weigh more, and each further occurrence of a word in a document
    adds less, the longer the document the less. All but the logarithm in a
    word's weight is whole-number arithmetic, so scores are the same in every
    run. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, only
    scores above 0; equal scores are ranked by ``doc_id``, null first. Every
    row counts: repeated documents each take a rank, repeated items each get
    their own list. Texts without words, null ones too, find nothing and are
    never found; the same holds for empty tables.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "search")
    asked = write_and_read(items.select("item_id", F.monotonically_increasing_id().alias("item"), _terms("text").alias("terms")), f"{folder}/items")
    total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes = total // pass_terms + 1
    found = []
    for number in range(passes):
        table = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).select("item", "terms").toArrow()
        lists = table["terms"].combine_chunks()
        terms, rows = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        documents, words, holding = _statistics(docs, terms)
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        sizes = lists.value_lengths().to_numpy()
        some = sizes > 0
        first = np.concatenate([[0], np.cumsum(sizes[some])]).astype(np.int64)
        queries = Queries(table["item"].to_numpy()[some], first, rows.astype(np.int64), terms, weights)
        found.append(write_and_read(_best(docs, queries, documents, words, k), f"{folder}/{number}"))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
