from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from wikiload.llm import parity_join

SCHEMA = "doc_id bigint, text string, form string, key string"


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def compare_all_pairs(docs):
    sets, root = [shingle_set(t) for _, t in docs], list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    return sorted((i, len(sets[n]), min(docs[j][0] for j in range(len(docs)) if root[j] == root[n])) for n, (i, _) in enumerate(docs))


def edited(rng, words, edits):
    words = list(words)
    for at in rng.integers(0, len(words), edits):
        kind = rng.integers(0, 3)
        words[at] = ("new", "", f"{words[at]} more")[kind]
    return " ".join(words)


def test_groups_equal_comparing_all_pairs(spark):
    rng, texts = np.random.default_rng(8), []
    for length in (4, 12, 21, 40, 90, 200, 700):
        words = rng.choice([f"w{i}" for i in range(300)], length)
        texts += [edited(rng, words, e) for e in (0, 0, 1, 1, 2, 2, 3, length // 30, length // 25, length // 20)]
    docs = list(enumerate([*texts, None, "", " \t", "a b", "A  b", "a b c", "a b c a b c a b c"], 1))
    rows = parity_join.similar_texts(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, rows)) == compare_all_pairs(docs)


@pytest.mark.parametrize("with_original", [True, False])
def test_large_family_loses_no_link(spark, with_original):
    rng = np.random.default_rng(5)
    words = rng.choice([f"w{i}" for i in range(300)], 80)
    texts = [edited(rng, words, rng.integers(1, 6)) for _ in range(500)] + [" ".join(words)] * with_original
    docs = list(enumerate(texts, 1))
    rows = parity_join.similar_texts(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)).collect()
    assert sorted(map(tuple, rows)) == compare_all_pairs(docs)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(1)
    for size in [*range(1, 60), 200, 1000]:
        for smaller in {size, -(-9 * size // 10)}:
            union = rng.integers(1, 2**62, 2 * size).astype(np.uint64)
            differ = next(d for d in range(2 * size, -1, -1) if 100 * (size + smaller - d) >= 90 * (size + smaller + d) and (size + smaller - d) % 2 == 0)
            common = (size + smaller - differ) // 2
            a, b = union[:size], np.concatenate([union[:common], union[size : size + smaller - common]])
            keys, begin = parity_join.join_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 0.9)
            assert not differ or set(keys[: begin[1]]) & set(keys[begin[1] :]), (size, smaller)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c d", "", "")] * 2 + [(None, "a b c d", "", ""), (5, None, "", "")], SCHEMA)
    assert sorted(map(tuple, parity_join.similar_texts(docs).collect()), key=str) == [(2, 2, 2), (2, 2, 2), (5, 0, 5), (None, 2, 2)]
    assert parity_join.similar_texts(docs.limit(0)).count() == 0
