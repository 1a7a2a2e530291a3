from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from wikiload.llm import dartminhash, neardup, similar_sets

SCHEMA = "doc_id bigint, text string, form string, class string"


def shingle_counts(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_force(docs):
    """Least id of each document's class, by comparing all pairs."""
    sets, root = [shingle_counts(t) for _, t in docs], list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if sets[a] and sets[b] and (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total():
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    return {docs[i][0]: min(docs[j][0] for j in range(len(docs)) if root[j] == root[i]) for i in range(len(docs))}


def corpus():
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(12):
        words = rng.choice([f"w{i}" for i in range(500)], 120)
        texts.append(" ".join(words))
        for edits in (0, 1, 1, 2, 3, 9):
            copy = words.copy()
            copy[rng.integers(0, 120, edits)] = "edited"
            texts.append(" ".join(copy).upper())
    line = " ".join(texts[0].split()[:20])
    texts += [f"{line} " * 6, f"{line} " * 7, f"{line} " * 30]  # alike as plain sets, but not by weight
    return [*texts, None, "", " ,.", "two words", "Two words!", "two other words"]


def test_classes_equal_brute_force(spark):
    docs = list(enumerate(corpus(), 1))
    rows = neardup.near_duplicates(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA).repartition(3)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == brute_force(docs)
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in rows)


def test_near_copies_within_a_family_that_shares_a_passage(spark):
    passage, texts = [f"p{i}" for i in range(260)], []
    for i in range(150):
        texts.append(" ".join(passage + [f"t{i}x{j}" for j in range(40)]))
        texts.append(" ".join(passage + [f"t{i}x{j}" if j < 12 else f"u{i}x{j}" for j in range(40)]))
    docs = list(enumerate(texts, 1))
    expected = brute_force(docs)
    assert len(set(expected.values())) == 150
    rows = neardup.near_duplicates(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == expected


def test_near_copies_that_differ_from_all_others_in_common_words(spark):
    """Each word is in half of the texts, so no word tells which two are near copies."""
    rng = np.random.default_rng(6)
    codes = np.unique(rng.integers(0, 2, (6000, 14)), axis=0)
    codes = codes[(codes.sum(axis=1) % 2 == 0) | (rng.random(len(codes)) < 0.01)]  # mostly codes that differ in two places at least
    root = np.arange(len(codes))
    for a, b in np.argwhere((codes[:, None] != codes).sum(axis=2) == 1):
        root[root == max(root[a], root[b])] = min(root[a], root[b])
    texts = [" ".join(["all", "texts", *(f"w{i}x{bit} v{i}x{bit}" for i, bit in enumerate(code))]) for code in codes.tolist()]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA)
    rows = neardup.near_duplicates(docs, words=1, bands=5, band_rows=1).collect()
    assert len(set(root.tolist())) < len(root)
    assert {r["doc_id"]: r["class_id"] for r in rows} == dict(enumerate(root.tolist()))


def test_groups_dealt_to_several_tasks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SKETCHES", 4)
    monkeypatch.setattr(similar_sets, "ELEMENTS", 300)
    test_classes_equal_brute_force(spark)


def test_sketches_tell_long_sets_apart():
    rng = np.random.default_rng(3)
    sets = []
    for size in (40, 1000, 3000, 4095, 4096, 4100, 9000, 40000):
        elements = rng.integers(1, 2**62, size + size // 50).astype(np.uint64)
        sets += [np.sort(elements[:size]), np.sort(elements[size // 50 :])]
    close = similar_sets._close(pa.table({"sketch": similar_sets.sketches(sets), "size": [len(s) for s in sets]}), 900_000)
    a, b = np.triu_indices(len(sets), 1)
    assert close(a, b).tolist() == ((a % 2 == 0) & (b == a + 1)).tolist()


def test_texts_with_equal_signatures_are_compared_one_by_one(spark):
    words = [f"w{i}" for i in range(5004)]
    docs = [(0, " ".join(words[:4004]))]  # 0.8 similar to the whole text, less to one with another word in this part
    docs += [(i, " ".join("edited" if j == 300 * i else w for j, w in enumerate(words))) for i in range(1, 10)]
    docs.append((10, " ".join(words)))
    rows = neardup.near_duplicates(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)).collect()
    assert {r["class_id"] for r in rows} == {0}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "", "")] * 3 + [(None, "a b c d e f", "", ""), (None, None, "", "")], SCHEMA)
    rows = neardup.near_duplicates(docs).collect()
    assert sorted((r["class_size"], r["kept"]) for r in rows) == [(1, True), (4, False), (4, False), (4, False), (4, True)]
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("heavy", [1.0, 6.5])
def test_signatures_agree_as_often_as_weighted_sets_overlap(heavy):
    rng = np.random.default_rng(2)
    shared, own = rng.integers(1, 2**62, 60).astype(np.uint64), rng.integers(1, 2**62, (2, 20)).astype(np.uint64)
    elements = np.concatenate([shared, own[0], shared, own[1]])
    weights = np.concatenate([np.full(60, heavy), np.ones(20)] * 2)
    a, b = dartminhash.signatures(elements, np.array([0, 80, 160]), 4000, None if heavy == 1 else weights)
    assert abs((a == b).mean() - 60 * heavy / (60 * heavy + 40)) < 0.03


def test_components_follow_long_paths(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101)]
    found = similar_sets.components(spark.createDataFrame(path, "a bigint, b bigint")).collect()
    assert dict(map(tuple, found)) == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def test_short_texts_have_one_shingle():
    _, first = similar_sets.shingles(pa.array(["a b", None, "a b c d e", "a b c d e f", ""]), 5)
    assert np.diff(first).tolist() == [1, 0, 1, 2, 0]
