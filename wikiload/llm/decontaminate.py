"""Find benchmark items in training documents with suffix arrays.

The words of each part of the corpus (a shard) are put in a suffix array;
every suffix of every item is looked up in it by binary search. That gives
the longest verbatim match of each suffix and all places where a window of
an item occurs. Shards are built and searched where the documents are read,
so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiload.llm.words import slices, word_hashes

WINDOW = 10
#: Words in a suffix array; longer runs of words are cut with an overlap.
SHARD_WORDS = 1 << 20
#: Code points of items sent to the executors at once; more go in several blocks.
ITEM_CHARS = 16_000_000
FOUND = "words bigint, spans array<struct<start:bigint,stop:bigint>>, items array<string>, longest struct<words:bigint,start:bigint,item:string,item_start:bigint>"

_ARROW = pa.struct(
    [
        ("words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ("items", pa.list_(pa.string())),
        ("longest", pa.struct([("words", pa.int64()), ("start", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())])),
    ]
)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` sorted by the ``depth`` words that follow (doubling)."""
    count = len(words)
    order = np.argsort(words, kind="stable")
    new = np.ones(count, dtype=bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.zeros(count + 1, dtype=np.int64)  # 1 + first place of those alike so far; 0 beyond the end
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0)) + 1
    length = 1
    slots = np.arange(count)
    while length < depth:
        alike = ~new
        alike[:-1] |= ~new[1:]
        slots = slots[alike]
        if not len(slots):
            break
        tied = order[slots]
        key = rank[tied] * (count + 1) + rank[np.minimum(tied + length, count)]
        inner = np.argsort(key, kind="stable")
        order[slots] = tied[inner]
        key = key[inner]
        new = np.ones(len(slots), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
        length *= 2
    return order


def _narrow(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, ahead: int, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the suffixes low to high, alike in ``ahead`` words, those that go on with ``value``."""

    def bound(low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at = order[middle] + ahead
            there = words[np.minimum(at, len(words) - 1)]
            less = (at >= len(words)) | ((there <= value[open_]) if after else (there < value[open_]))
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        return low

    start = bound(low, high, after=False)
    return start, bound(start, high, after=True)


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges, and the range of each."""
    length = high - low
    which = np.repeat(np.arange(len(low)), length)
    return np.arange(length.sum()) + np.repeat(low - np.cumsum(length) + length, length), which


@dataclass(frozen=True)
class Items:
    """Benchmark items as one run of word hashes with a start for each item."""

    ids: list[str | None]
    words: np.ndarray
    first: np.ndarray
    window: int

    @classmethod
    def of(cls, ids: list, texts: list[str | None], window: int) -> Items:
        return cls([None if i is None else str(i) for i in ids], *word_hashes(pa.array(texts, pa.string())), window)

    def find(self, texts: pa.Array) -> list[dict]:
        """For each text what ``FOUND`` says."""
        hashes, first = word_hashes(texts)
        count = np.diff(first)
        begin = first[:-1] + np.arange(len(texts))
        words = np.insert(hashes, first[1:], 0)  # a 0 after each text, which no item holds
        sizes = np.diff(self.first)
        overlap = int(sizes.max(initial=0))
        marks = np.zeros(len(words) + 1, dtype=np.int64)
        longest = np.zeros((len(texts), 3), dtype=np.int64)
        items: list[set] = [set() for _ in range(len(texts))]
        for at in range(0, len(words) if len(self.words) else 0, SHARD_WORDS):
            self._search(words[at : at + SHARD_WORDS + overlap], at, begin, marks, longest, items)
        hit = np.concatenate([[False], np.cumsum(marks[:-1]) > 0, [False]])
        starts, stops = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
        spans: list[list] = [[] for _ in range(len(texts))]
        for doc, start, stop in zip((np.searchsorted(begin, starts, side="right") - 1).tolist(), starts.tolist(), stops.tolist(), strict=True):
            spans[doc].append({"start": start - int(begin[doc]), "stop": stop - int(begin[doc])})
        out = []
        for doc, (length, place, suffix) in enumerate(longest.tolist()):
            item = int(np.searchsorted(self.first, suffix, side="right")) - 1
            best = {"words": length, "start": place - int(begin[doc]), "item": self.ids[item], "item_start": suffix - int(self.first[item])} if length else None
            out.append({"words": int(count[doc]), "spans": spans[doc], "items": [self.ids[i] for i in sorted(items[doc])], "longest": best})
        return out

    def _search(self, words, at, begin, marks, longest, items) -> None:
        order = suffix_array(words, int(np.diff(self.first).max()))
        suffix = np.arange(len(self.words))
        item = np.searchsorted(self.first, suffix, side="right") - 1
        end = self.first[item + 1]
        needed = np.minimum(self.window, end - self.first[item])
        low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(words))
        ahead = 0
        while len(suffix := suffix[going := suffix + ahead < end]):
            item, end, needed, low, high = (x[going] for x in (item, end, needed, low, high))
            low, high = _narrow(words, order, low, high, ahead, self.words[suffix + ahead])
            ahead += 1
            going = low < high
            suffix, item, end, needed, low, high = (x[going] for x in (suffix, item, end, needed, low, high))
            whole = np.flatnonzero(needed <= ahead)
            if not len(whole):
                continue
            places, which = _expand(low[whole], high[whole])
            found = order[places] + at
            docs = np.searchsorted(begin, found, side="right") - 1
            better = ahead > longest[docs, 0]
            longest[docs[better]] = np.column_stack([np.full(better.sum(), ahead), found[better], suffix[whole][which[better]]])
            now = needed[whole][which] == ahead
            np.add.at(marks, found[now], 1)
            np.add.at(marks, found[now] + ahead, -1)
            for pair in np.unique(docs[now] * len(self.ids) + item[whole][which[now]]).tolist():
                items[pair // len(self.ids)].add(pair % len(self.ids))


def _finder(spark: SparkSession, items: Items, text: Column) -> Column:
    held = spark.sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(held.value.find(part), _ARROW) for part in slices(texts)] or [pa.array([], _ARROW)])

    return find.asNondeterministic()(text)  # so that a filter on it doesn't run it twice


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW, item_chars: int = ITEM_CHARS) -> DataFrame:
    """``docs`` with a struct column ``name`` that says which words items hold.

    Words are runs of letters, digits and characters outside ASCII; A-Z count
    as a-z. An item occurs where ``window`` of its words in a row do, or all
    of a shorter item. The struct has ``words`` (of the document), ``spans``
    (hit words, from start up to stop), ``items`` (ids, as strings) and
    ``longest`` (the longest verbatim match, null without any). ``benchmark``
    has ``item_id`` and ``text``; null texts have no words, and a benchmark
    of over ``item_chars`` is searched in blocks of about that size.
    """
    benchmark = benchmark.select("item_id", "text")
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // item_chars + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    columns = []
    for b in range(blocks):
        rows = benchmark.where(block == b).collect()
        columns.append(f"{name}_{b}")
        docs = docs.withColumn(columns[-1], _finder(docs.sparkSession, Items.of([r[0] for r in rows], [r[1] for r in rows], window), F.col("text")))
    parts = [F.col(c) for c in columns]
    together = lambda field: F.flatten(F.array(*(p[field] for p in parts)))
    longest = F.array_max(F.array(*(p["longest"] for p in parts)))
    merged = F.struct(parts[0]["words"].alias("words"), together("spans").alias("spans"), F.array_distinct(together("items")).alias("items"), longest.alias("longest"))
    return docs.withColumn(name, merged).drop(*columns)


def hit_words(spans: Column) -> Column:
    """How many words the spans cover, counting overlaps once."""
    start = F.struct(F.lit(0).cast("long").alias("reached"), F.lit(0).cast("long").alias("total"))
    add = lambda a, s: F.struct(F.greatest(a["reached"], s["stop"]).alias("reached"), (a["total"] + F.greatest(F.lit(0), s["stop"] - F.greatest(a["reached"], s["start"]))).alias("total"))
    return F.aggregate(F.sort_array(spans), start, add, lambda a: a["total"])
