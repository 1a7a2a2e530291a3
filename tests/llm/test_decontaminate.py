from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikiload.llm import decontaminate
from wikiload.llm.decontaminate import hit_words, suffix_array, with_matches


def find_all(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = find_all(text), set(), set()
    for item_id, item in items:
        own = find_all(item)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("shard_words", [5, decontaminate.SHARD_WORDS])
def test_matches_equal_brute_force(monkeypatch, shard_words):
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", shard_words)
    rng = np.random.default_rng(3)
    draw = lambda n: " ".join(rng.choice(["a", "B", "é", "d-"], n))
    items = [(1, draw(9)), (2, draw(3)), (3, ""), (4, None), (5, draw(6)), (5, draw(5))]
    texts = [None, "", "a", *(draw(n) for n in rng.integers(1, 60, 80))]
    found = decontaminate.Items.of(*zip(*items, strict=True), 4).find(decontaminate.pa.array(texts))
    for text, row in zip(texts, found, strict=True):
        hits = sum(s["stop"] - s["start"] for s in row["spans"])
        assert (row["words"], hits, sorted(set(row["items"]))) == brute_force(text, items, 4)


def test_suffix_array_is_sorted():
    words = np.random.default_rng(1).integers(1, 4, 300).astype(np.uint64)
    order = suffix_array(words, 400)
    suffixes = [tuple(words[i:].tolist()) for i in order]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("item_chars", [30, 10**6])
def test_spans_longest_match_and_other_columns(spark, item_chars):
    items = spark.createDataFrame([(7, "one two three four five"), (8, "three four five six"), (9, None)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "x One, two three four five six", "k"), (2, None, None), (3, "one two", "m")], "doc_id bigint, text string, items string")
    found = with_matches(docs, items, "match", window=3, item_chars=item_chars)
    rows = {r["doc_id"]: r for r in found.select("*", hit_words("match.spans").alias("hits")).collect()}
    assert (rows[1]["hits"], rows[1]["items"], sorted(rows[1]["match"]["items"])) == (6, "k", ["7", "8"])
    assert tuple(rows[1]["match"]["longest"]) == (5, 1, "7", 0)
    assert rows[2]["hits"] == rows[3]["hits"] == 0 and rows[2]["match"]["longest"] is None
    assert with_matches(docs, items.limit(0), "match").where(F.size("match.spans") > 0).count() == 0
    assert with_matches(docs.limit(0), items, "match").count() == 0
