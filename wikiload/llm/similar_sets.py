"""Find all sets that are linked by similarity, among those that share a key.

Sets that share a key are compared by short sketches first. Sketches that are
close enough join their sets to families, and links carry over; no similar pair
is ever split. Then the sets of a family are compared themselves. A pair that is
linked already, by way of others, is not compared again, so a group gives at
most one link for each member. A group too large for one task is dealt to
several, so that each two of its members meet in one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiload.llm.words import ALPHANUMERIC, mix, slices, word_hashes
from wikiload.session import run_dir, write_and_read

#: Least and most 64-bit words of a sketch. Long sets have longer ones: in a short one their bits would cancel out.
WORDS, MOST_WORDS = 8, 256
#: Sketches, and elements of sets, that one task compares with each other.
SKETCHES, ELEMENTS = 1 << 14, 1 << 21


def parities(elements: np.ndarray, first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sketches of several sets, of ``words`` 64-bit words each, and where each begins.

    Every element flips one bit, so sketches of equal length differ in at most
    as many bits as the sets differ in elements.
    """
    begin = np.concatenate([[0], np.cumsum(words)])
    owner = np.repeat(np.arange(len(words)), np.diff(first))
    used = words[owner] > 0
    owner, elements = owner[used], elements[used]
    out = np.zeros(begin[-1], dtype=np.uint64)
    word = begin[owner] + ((elements >> np.uint64(6)) % words[owner].astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(out, word, np.left_shift(np.uint64(1), elements & np.uint64(63)))
    return out, begin


def sketch_words(sizes: np.ndarray) -> np.ndarray:
    """64-bit words of the sketches of sets of these sizes: about a bit for each element.

    They are powers of two, so a long sketch folds to the shorter one of the same set.
    """
    bits = np.clip(sizes, 64 * WORDS, 64 * MOST_WORDS)
    return 1 << (np.log2(bits).astype(np.int64) - 6)


def shingles(texts: pa.Array, words: int, word_bytes: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``words`` words, and where each text's begin.

    A text of fewer words, but not none, has one shingle: all of it.
    """
    hashes, first = word_hashes(texts, word_bytes)
    count = np.diff(first)
    runs = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    stop = np.repeat(first[1:], runs)
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    for i in range(words):
        out = mix(out + np.where(at + i < stop, padded[at + i], np.uint64(0)) + np.uint64(i + 1))
    return out, begin


def sketches(sets: list[np.ndarray]) -> pa.Array:
    """The sketch of each set that :func:`similar_classes` needs."""
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    bits, begin = parities(np.concatenate(sets), first, sketch_words(np.diff(first)))
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(bits.view(np.int64)))


def similar_classes(docs: DataFrame, rows: DataFrame, elements: Callable[[pa.Array], list[np.ndarray]], similarity: float) -> DataFrame:
    """``node`` and ``root``: sets linked by similarity, maybe by way of others, have one root.

    ``rows`` tells each text's ``digest``, ``form`` (equal for equal sets, null
    for empty ones), ``size``, ``sketch`` (see :func:`sketches`) and ``keys``, of
    which similar sets share one. ``docs`` has ``digest`` and ``text``; one text
    of each form is read again if its sketch is close to another. ``elements``
    gives the sorted elements of each text of an Arrow array. Sets are similar
    if their Jaccard similarity is at least ``similarity``, to six decimals.
    Roots, and sets that are similar to no other, are left out.
    """
    folder = run_dir(docs.sparkSession, "similar")
    millionths = round(similarity * 1_000_000)

    @F.arrow_udf("array<bigint>")
    def read(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts, 1 << 20):
            sets = elements(part)
            first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate(sets).view(np.int64))))
        return pa.concat_arrays(parts)

    rows = rows.where(F.col("form").isNotNull())
    keyed = rows.select("form", F.explode("keys").alias("key")).repartition("key")  # shuffled once, for counting and for choosing
    several = keyed.groupBy("key").agg(F.min("form").alias("low"), F.max("form").alias("high")).where("low < high").select("key")
    shared = write_and_read(keyed.join(several.hint("merge"), "key", "left_semi").distinct(), f"{folder}/shared")
    sketched = rows.groupBy("form").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    sketched = _dealt(shared, F.lit(1), SKETCHES).join(sketched.hint("merge"), "form").select(F.explode("blocks").alias("block"), "form", "size", "sketch")
    families = components(_linked(sketched, lambda table: _close(table, millionths)))
    families = families.union(families.select("root", "root").distinct()).toDF("form", "key")

    chosen = rows.join(families.hint("merge"), "form").groupBy("key", "form").agg(F.min("digest").alias("digest"), F.first("size").alias("size"))
    chosen = write_and_read(_dealt(chosen, F.col("size"), ELEMENTS).select("digest", "form", "blocks"), f"{folder}/chosen")
    wanted = chosen.select("digest").distinct().hint("merge")  # it grows with the corpus, so it is never broadcast
    texts = docs.join(wanted, "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text"))
    sets = texts.join(chosen.hint("merge"), "digest").select("form", "blocks", read("text").alias("set"))
    return components(_linked(sets.select(F.explode("blocks").alias("block"), "form", "set"), lambda table: _similar(table, millionths)))


def _dealt(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """``members`` with the ``blocks`` that each is compared in.

    Each two members (``form``) of a ``key`` meet in a block, and the members
    of a block weigh about ``most`` together, or less.
    """
    total = members.groupBy("key").agg(F.sum(weight).alias("total"))
    parts = total.select("key", F.when(F.col("total") <= most, 1).otherwise(F.ceil(2 * F.col("total") / most)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("form"), "parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    blocks = F.transform(others, lambda other: F.xxhash64("key", F.least("part", other), F.greatest("part", other)))
    return members.join(parts.hint("merge"), "key").withColumn("part", part).withColumn("blocks", blocks).drop("parts", "part")


def _linked(members: DataFrame, compare: Callable[[pa.Table], Callable]) -> DataFrame:
    """Links ``a`` and ``b`` that join all members of a ``block`` that are linked by any path.

    ``compare`` takes a table of members and returns a function that tells, for
    two arrays of their places, which pairs are linked.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            block, form = table["block"].to_numpy(), table["form"].to_numpy()
            root = joined(np.searchsorted(block, block, side="right"), compare(table))
            member = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(form[member]), pa.array(form[root[member]])], names=["a", "b"])

    return members.repartition("block").sortWithinPartitions("block").mapInArrow(link, "a bigint, b bigint")


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole blocks from batches that are sorted by ``block``."""
    held = []
    for batch in batches:
        if batch.num_rows:
            block = batch["block"].to_numpy()
            last = int(np.searchsorted(block, block[-1]))
            if held and (last or held[-1]["block"][0].as_py() != block[0]) or last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def joined(end: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member that each member is linked with by any path.

    Members of a group stand together, and ``end`` tells each where its group
    ends. Only pairs that are not joined yet are passed to ``linked``.
    """
    root = np.arange(len(end))
    member, ahead = root, 1
    while len(member := member[member + ahead < end[member]]):
        a = member[root[member] != root[member + ahead]]
        a = a[linked(a, a + ahead)] if len(a) else a
        while len(a := a[root[a] != root[a + ahead]]):
            low, high = np.minimum(root[a], root[a + ahead]), np.maximum(root[a], root[a + ahead])
            np.minimum.at(root, high, low)
            while (root != (root := root[root])).any():
                pass
        ahead += 1
    return root


def _folded(bits: np.ndarray, begin: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each number of words the sketches of at least so many, folded to it, and each set's row among them."""
    words = np.diff(begin)
    width = int(words.max(initial=WORDS))
    member, rows, out = np.empty(0, np.int64), np.empty((0, 2 * width), np.uint64), {}
    while width >= WORDS:
        new = np.flatnonzero(words == width)
        member = np.concatenate([member, new])
        rows = np.concatenate([rows[:, :width] ^ rows[:, width:], bits[begin[new][:, None] + np.arange(width)]])
        place = np.zeros(len(words), np.int64)
        place[member] = np.arange(len(member))
        out[width] = rows, place
        width //= 2
    return out


def _few_differ(bits: np.ndarray, begin: np.ndarray, sizes: np.ndarray, millionths: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Which pairs may be similar, as their sketches and sizes differ little enough."""
    share = (1_000_000 - millionths) / (1_000_000 + millionths)
    words, folded = np.diff(begin), _folded(bits, begin)

    def few(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        most = share * (sizes[a] + sizes[b]) + 1e-6
        near = np.abs(sizes[a] - sizes[b]) <= most
        shorter = np.where(near, np.minimum(words[a], words[b]), 0)
        for width, (rows, place) in folded.items():
            at = np.flatnonzero(shorter == width)
            near[at] = np.bitwise_count(rows[place[a[at]]] ^ rows[place[b[at]]]).sum(axis=1, dtype=np.int64) <= most[at]
        return near

    return few


def _close(table: pa.Table, millionths: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sketch = table["sketch"].combine_chunks()
    begin = np.concatenate([[0], np.cumsum(sketch.value_lengths().to_numpy(), dtype=np.int64)])
    return _few_differ(sketch.flatten().to_numpy().view(np.uint64), begin, table["size"].to_numpy(), millionths)


def _similar(table: pa.Table, millionths: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sets = table["set"].combine_chunks()
    sizes, elements = sets.value_lengths().to_numpy().astype(np.int64), sets.flatten().to_numpy()
    first = np.concatenate([[0], np.cumsum(sizes)])
    few = _few_differ(*parities(elements.view(np.uint64), first, sketch_words(sizes)), sizes, millionths)
    distinct, codes = np.unique(elements, return_inverse=True)

    def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many elements both sets of each pair have."""
        sets, pair = np.concatenate([a, b]), np.tile(np.arange(len(a)), 2)
        count = sizes[sets]
        at = np.arange(count.sum()) + np.repeat(first[sets] - (np.cumsum(count) - count), count)
        both = np.sort(np.repeat(pair, count) * len(distinct) + codes[at])
        return np.bincount(both[1:][both[1:] == both[:-1]] // len(distinct), minlength=len(a))

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = few(a, b)
        a, b = a[out], b[out]
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes[a] + sizes[b]) // ELEMENTS)) + 1
        common = np.concatenate([shared(*pairs) for pairs in zip(np.split(a, cuts), np.split(b, cuts), strict=True)])
        out[out] = common * 1_000_000 >= millionths * (sizes[a] + sizes[b] - common)
        return out

    return similar


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to by any path.

    ``links`` has ``a`` and ``b``. Every step points neighbours to their
    least common neighbour (large and small stars) until nothing changes,
    which takes about the logarithm of the longest path. Each step is written
    to the shared folder. Nodes without links to others are left out.
    """
    folder = run_dir(links.sparkSession, "components")

    def lower(pairs: DataFrame) -> DataFrame:
        """Each node with its least neighbour or itself."""
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))

    state, step = None, 0
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        stars = write_and_read(stars, f"{folder}/{step}")
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, step = seen, step + 1
        both = stars.union(stars.select("b", "a"))
        large = both.join(lower(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = lower(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        stars = small.where("a > b").distinct()
