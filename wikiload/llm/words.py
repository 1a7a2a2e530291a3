"""Words of whole columns of text as 64-bit hashes, without a Python loop per word.

Texts arrive as Arrow arrays. Their UTF-8 bytes are scanned in blocks with
numpy; a word that crosses a block is put together from its parts, so memory
does not grow with the length of a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WRAP = 1 << 64

SPACES = b" \t\n\x0b\x0c\r"


def _word_bytes(separators: bytes) -> np.ndarray:
    keep = np.ones(256, dtype=bool)
    keep[np.frombuffer(separators, dtype=np.uint8)] = False
    return keep


#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = _word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Everything but white space.
NON_SPACE = _word_bytes(SPACES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value of each byte (A-Z as a-z), powers of the base and of its inverse."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]

    def powers(base: int) -> np.ndarray:
        out = np.full(BLOCK + 1, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return values, powers(_BASE), powers(pow(_BASE, -1, _WRAP))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(places, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """Parts of a column of about ``size`` bytes of text, one row at least."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC, beginning: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word.

    A word is a longest run of ``word_bytes``; A-Z count as a-z. The second
    array has one entry more than there are texts. With ``beginning``, only so
    many bytes of each word count.
    """
    data, offsets = text_bytes(texts)
    values, powers, inverses = _tables()
    edges = np.unique(offsets)
    hashes, begins = [], []
    open_hash, open_length = 0, 0
    for a in range(0, len(data), BLOCK):
        part = data[a : a + BLOCK]
        inside = word_bytes[part]
        cut = np.zeros(len(part) + 1, dtype=bool)
        cut[edges[np.searchsorted(edges, a) : np.searchsorted(edges, a + len(part), side="right")] - a] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | cut[1:-1]
        ends[:-1] &= ~inside[1:] | cut[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(np.where(inside, values[part], np.uint64(0)) * powers[: len(part)], out=sums[1:])
        continued = bool(open_length and len(starts) and starts[0] == 0 and not cut[0])
        until = ends
        if beginning is not None:
            until = np.minimum(ends, starts + beginning)
            if continued:
                until[0] = min(ends[0], max(0, beginning - open_length))
        found = (sums[until] - sums[starts]) * inverses[starts]
        begin = starts + a
        if continued:
            found[0] = (open_hash + int(found[0]) * pow(_BASE, open_length, _WRAP)) % _WRAP
            hashes[-1], begin[0] = hashes[-1][:-1], begins[-1][-1]
            begins[-1] = begins[-1][:-1]
            length = open_length + int(ends[0])
        else:
            length = int(ends[0] - starts[0]) if len(starts) else 0
        if len(starts) and ends[-1] == len(part):
            open_hash, open_length = int(found[-1]), length if len(starts) == 1 else int(ends[-1] - starts[-1])
        else:
            open_length = 0
        hashes.append(found)
        begins.append(begin)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(begins), offsets)
