from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from wikiload.llm import treap_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, rank string, score string"


def terms(text):
    return Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranking(docs, items, k):
    """Scores of all documents for each item, the best k of them."""
    docs = [(i, terms(t)) for i, t in docs]
    count, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    ranked = []
    for item, text in items:
        scores = []
        for i, c in docs:
            mass = 50 + 50 * sum(c.values()) * count // total
            weight = lambda t: math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * mass)) for t in terms(text) if t in c), i is not None, i))
        ranked += [(item, rank, i, -s) for rank, (s, _, i) in enumerate([x for x in sorted(scores) if x[0] < 0][:k], 1)]
    return ranked


def corpus():
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(200)]
    chances = 1 / np.arange(1, 201)
    texts = [" ".join(rng.choice(words, rng.integers(1, 60), p=chances / chances.sum())) for _ in range(400)]
    docs = list(enumerate(texts + texts[:90] + [texts[3].upper()] * 30 + ["", " .,", None, "É é W3 w3"], 1))
    docs += [(None, texts[3]), docs[5], docs[5]]
    items = [(str(i), " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(12)]
    return docs, [*items, items[0], ("none", None), ("blank", " "), ("unknown", "zebra"), (None, "w7 É")]


@pytest.mark.parametrize("pass_terms", [1_000_000, 40])
def test_ranking_equals_scoring_every_document(spark, pass_terms):
    docs, items = corpus()
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, doc_id int")
    found = treap_search.best_documents(table, asked, 20, pass_terms).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_ranking(docs, items, 20), key=str)


@pytest.mark.parametrize("width", [1, 7, 256])
def test_search_finds_the_best_columns_of_any_grid(monkeypatch, width):
    monkeypatch.setattr(treap_search, "WIDTH", width)
    rng = np.random.default_rng(width)
    for height in (1, 3, 6):
        side = 1 << height
        grid = np.where(rng.random((side, side)) < 0.3, rng.integers(1, 5, (side, side)), 0)
        rows, columns = np.nonzero(grid)
        treap = treap_search.build(rows, columns, grid[rows, columns], height)
        asked = rng.permutation(side)[: side // 2 + 1]
        weights = rng.integers(0, 4, len(asked))
        scores = weights @ grid[asked]
        expected = sorted((-s, c) for c, s in enumerate(scores.tolist()) if s)[:5]
        found = treap_search.search(treap, side, asked, weights, 5)
        assert list(zip((-found[1]).tolist(), found[0].tolist(), strict=True)) == expected


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "", "")], SCHEMA), spark.createDataFrame([("1", "a")], "item_id string, text string")
    assert treap_search.best_documents(docs.limit(0), items).collect() == []
    assert treap_search.best_documents(docs, items.limit(0)).collect() == []
