"""Repetition inside texts: maximal runs of words that repeat with one period.

A suffix array with its common prefix lengths (LCP) is built over the words of
many texts at once. Each LCP interval holds the suffixes that begin with the
same ``depth`` words. A suffix and the one ``depth`` words further in one
interval, but in different children of it, are a square that cannot be moved to
the right. Only the suffixes of the smaller child are tried, so all intervals
together take about n log n steps. Each square is then moved to the left as
far as it goes, which gives the whole run. All steps are array operations; no
tree is built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiload.llm.words import slices, text_bytes

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
SLICE_BYTES = 1 << 20
RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
REPETITION = T.StructType().add("words", "long").add("runs", T.ArrayType(RUN)).add("collapsed", "string")


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4 and so on symbols; the last ranks all differ.

    The last symbol of each text occurs nowhere else, so no suffix is compared
    beyond its text. Each step sorts only suffixes that are still equal to
    others.
    """
    order = np.argsort(symbols, kind="stable")
    groups = np.flatnonzero(np.append(True, symbols[order][1:] != symbols[order][:-1]))
    sizes = np.diff(np.append(groups, len(symbols)))
    ranks = np.empty(len(symbols), dtype=np.int32)
    ranks[order] = np.repeat(groups, sizes)
    levels, open_ = [ranks], order[np.repeat(sizes > 1, sizes)]
    while len(open_):
        step = 1 << (len(levels) - 1)
        ranks = levels[-1]
        keys = ranks[open_].astype(np.int64) << 32 | ranks[open_ + step]
        order = np.argsort(keys, kind="stable")
        open_, keys = open_[order], keys[order]
        old = keys >> 32
        place = np.arange(len(open_))
        group = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
        inside = place - np.repeat(group, np.diff(np.append(group, len(open_))))
        part = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(part, len(open_)))
        ranks = ranks.copy()
        ranks[open_] = old + np.repeat(inside[part], sizes)
        levels.append(ranks)
        open_ = open_[np.repeat(sizes > 1, sizes)]
    return levels


def common_prefixes(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Symbols that each suffix in ``order`` shares with the one before it; 0 for the first."""
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(order), dtype=np.int32)
    for k in range(len(levels) - 2, -1, -1):
        equal = levels[k][a] == levels[k][b]
        a[equal] += 1 << k
        b[equal] += 1 << k
        shared[1:][equal] += 1 << k
    return shared


def _children(shared: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders between a child and its later siblings: (begin of the child, border, end of the siblings).

    Intervals of fewer than ``least`` suffixes are left out.
    """
    lows = [shared]
    while (1 << len(lows)) <= len(shared):
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    border = np.flatnonzero(shared)
    depth = shared[border]
    left, right = border.copy(), border + 1
    for k in range(len(lows) - 1, -1, -1):
        span = 1 << k
        before = np.maximum(left - span, 0)
        further = (left >= span) & (lows[k][np.minimum(before, len(lows[k]) - 1)] > depth)
        left[further] -= span
        further = (right + span <= len(shared)) & (lows[k][np.minimum(right, len(lows[k]) - 1)] >= depth)
        right[further] += span
    # An interval is at least as large as a child with its later siblings; earlier siblings only add to it.
    whole = left.copy()
    for k in range(len(lows) - 1, -1, -1):
        span = 1 << k
        further = (whole >= span) & (lows[k][np.minimum(np.maximum(whole - span, 0), len(lows[k]) - 1)] >= depth)
        whole[further] -= span
    large = right - whole + 1 >= least
    return left[large] - 1, border[large], right[large]


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """End and half length of each square that cannot be moved to the right."""
    ranks = levels[-1]
    order = np.empty(len(ranks), dtype=np.int64)
    order[ranks] = np.arange(len(ranks))
    shared = common_prefixes(levels, order)
    begin, border, end = _children(shared, LEAST_PERIODS)
    depth = shared[border].astype(np.int64)
    first_is_smaller = border - begin <= end - border
    low, high = np.where(first_is_smaller, begin, border), np.where(first_is_smaller, border, end)
    other_low, other_high = np.where(first_is_smaller, border, begin), np.where(first_is_smaller, end, border)
    ends, halves = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    total = np.cumsum(high - low)
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, 1 << 21), side="left")
    for a, b in zip(cuts, np.append(cuts[1:], len(total)), strict=True):
        sizes = high[a:b] - low[a:b]
        which = np.repeat(np.arange(a, b), sizes)
        place = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]
        suffix, step = order[place], depth[which]
        for partner, left in ((suffix + step, suffix), (suffix - step, suffix - step)):
            inside = np.flatnonzero((partner >= 0) & (partner < len(ranks)))
            rank = ranks[partner[inside]]
            found = inside[(rank >= other_low[which[inside]]) & (rank < other_high[which[inside]])]
            ends.append(left[found] + 2 * step[found])
            halves.append(step[found])
    return np.concatenate(ends), np.concatenate(halves)


def _begin(symbols: np.ndarray, ends: np.ndarray, periods: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Where the run with this end and period begins, not before ``floors``."""
    begin = ends - 2 * periods
    open_, width = np.arange(len(ends)), 16
    while len(open_):
        at = begin[open_, None] - 1 - np.arange(width)
        same = (at >= floors[open_, None]) & (symbols[np.maximum(at, 0)] == symbols[np.maximum(at, 0) + periods[open_, None]])
        moved = np.where(same.all(axis=1), width, same.argmin(axis=1))
        begin[open_] -= moved
        open_ = open_[moved == width]
        width = min(2 * width, max(16, (1 << 20) // max(1, len(open_))))
    return begin


def find_runs(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs of several sequences as rows (begin, length, period), in order.

    Sequence ``i`` is ``symbols[first[i]:first[i + 1]]`` without its last
    symbol, which has to occur nowhere else; no two sequences share a symbol.
    """
    levels = suffix_ranks(symbols)
    end, period = _squares(levels)
    del levels
    floor = first[np.searchsorted(first, end - 1, side="right") - 1]
    fits = end - floor >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    end, period, floor = end[fits], period[fits], floor[fits]
    fits = symbols[end - LEAST_PERIODS * period] == symbols[end - (LEAST_PERIODS - 1) * period]
    end, period, floor = end[fits], period[fits], floor[fits]
    order = np.lexsort((period, end))
    end, period, floor = end[order], period[order], floor[order]
    runs = [np.empty((0, 3), np.int64)]
    while len(end):  # the shortest period of each end first: its multiples are no periods of their own
        new = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
        begin = _begin(symbols, end[new], period[new], floor[new])
        runs.append(np.column_stack([begin, end[new] - begin, period[new]]))
        which = np.cumsum(np.append(True, end[1:] != end[:-1])) - 1
        multiple = (period % period[new][which] == 0) & (end - 2 * period >= begin[which])
        end, period, floor = end[~multiple], period[~multiple], floor[~multiple]
    found = np.concatenate(runs)
    found = found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _repetition(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    words = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    counts = np.array([len(w) for w in words])
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    symbols = np.zeros(first[-1], dtype=np.int64)
    numbers: dict[bytes, int] = {}
    inside = np.ones(len(symbols), dtype=bool)
    inside[first[1:] - 1] = False
    symbols[inside] = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for text in words for w in text), np.int64, counts.sum())
    runs = find_runs(symbols + np.repeat(np.arange(len(words)), counts + 1) * (len(numbers) + 1), first)
    edges = np.searchsorted(runs[:, 0], first)
    repeated = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeated) == 0
    for i in np.flatnonzero(np.diff(edges)):
        words[i] = [w for w, stays in zip(words[i], kept[first[i] : first[i + 1]], strict=False) if stays]
    runs[:, 0] -= np.repeat(first[:-1], np.diff(edges))
    rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=RUN.names)
    lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), rows)
    collapsed = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.array(counts.astype(np.int64)), lists, collapsed], names=["words", "runs", "collapsed"])


@F.arrow_udf(REPETITION)
def _found(texts: pa.Array) -> pa.Array:
    parts = [_repetition(part) for part in slices(texts, SLICE_BYTES)]
    return pa.concat_arrays(parts or [_repetition(texts)])


def repetition(text: Column) -> Column:
    """The runs of repeated words in a text, as one struct.

    Words are separated by ASCII white space and compared exactly. A run is a
    longest stretch of words in which words one ``period`` apart are equal, of
    at least 6 words and 4 periods; ``period`` is the smallest that fits.
    Fields: ``words`` (their number), ``runs`` (array of ``start``, ``length``
    and ``period`` in words, by start, then period) and ``collapsed`` (the text
    with one period of each run left, single spaces between words). Null, empty
    and blank texts have no words, no runs and an empty ``collapsed``. A text
    is worked on as a whole; that takes about 100 bytes a word, and 4 more each
    time its longest repeated passage doubles.
    """
    return _found(text)
