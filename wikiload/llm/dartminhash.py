"""Weighted min-hash signatures by throwing darts.

For each element, darts fall on the plane of weight and rank as a Poisson
process that only depends on the element. A dart counts if it lands under the
element's weight; each coordinate of the signature keeps the dart of lowest
rank. Two sets agree in a coordinate with a chance equal to their weighted
Jaccard similarity. Only darts of low rank are drawn, about k ln k for each
set, so the cost hardly grows with the length of the signature.
"""

from __future__ import annotations

import numpy as np

from wikiload.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _unit(x: np.ndarray) -> np.ndarray:
    """Uniform in (0, 1] from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def _throw(elements: np.ndarray, weights: np.ndarray | None, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Darts up to each element's rank limit: (index of the element, rank, dart).

    The weight axis is cut in regions of width 1, 2, 4 and so on; inside a
    region darts come in order of rank, at a rate equal to the width.
    """
    found = []
    highest = 1.0 if weights is None or not len(weights) else float(weights.max())
    region = 0
    while (bottom := float(2**region - 1)) < highest:
        width = 2.0**region
        at = np.arange(len(elements)) if weights is None else np.flatnonzero(weights > bottom)
        state = mix(elements[at] + np.array([region], np.uint64) * _STEP)
        rank = np.zeros(len(at))
        while len(at):
            state = mix(state + _STEP)
            rank = rank - np.log(_unit(state)) / width
            near = rank <= limits[at]
            at, state, rank = at[near], state[near], rank[near]
            if weights is None:
                found.append((at, rank, state))
            else:
                under = bottom + width * (1 - _unit(mix(state ^ _STEP))) < weights[at]
                found.append((at[under], rank[under], state[under]))
        region += 1
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0), np.empty(0, np.uint64))


def signatures(elements: np.ndarray, first: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """One row of ``size`` darts for each set.

    Set ``i`` holds ``elements[first[i]:first[i + 1]]`` (64-bit hashes); each
    weighs 1 unless ``weights`` says otherwise. An element that is repeated
    counts once. Sets without weight get zeros.
    """
    out = np.zeros((len(first) - 1, size), dtype=np.uint64)
    lengths = np.diff(first)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    total = lengths.astype(float) if weights is None else np.bincount(owner, weights, len(lengths))
    limit = size * (np.log(size) + 2) / np.maximum(total, 1e-12)
    left = total > 0
    while left.any():
        chosen = np.flatnonzero(left[owner])
        at, rank, dart = _throw(elements[chosen], None if weights is None else weights[chosen], limit[owner[chosen]])
        order = np.argsort(-rank)
        rows = owner[chosen[at[order]]]
        out[rows, (dart[order] % np.uint64(size)).astype(np.int64)] = dart[order]  # the last, of lowest rank, stays
        left &= (out == 0).any(axis=1)
        limit *= 2
    return out
