from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wikiload.llm import suffix_tree

SCHEMA = "doc_id bigint, text string, score string, row string"


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def corpus(seed, n):
    rng = np.random.default_rng(seed)
    parts = ["an", "er", "the", "of", "lo", "mi", "é"]
    return [" ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(30)) for _ in range(n)]


def sentences(seed, n):
    """Made-up texts in which each word is followed by one of two others."""
    rng, words = np.random.default_rng(seed), [f"{a}{b}{c}" for a in "bdgkm" for b in "aeiou" for c in "nrs"]
    texts = []
    for _ in range(n):
        at = [int(rng.integers(0, len(words)))]
        while len(at) < 30:
            at.append((7 * at[-1] + 11 * int(rng.integers(0, 2)) + 3) % len(words))
        texts.append(" ".join(words[i] for i in at))
    return texts


@pytest.mark.parametrize("frequent_words", [0, 5, suffix_tree.FREQUENT_WORDS])
def test_base_counts_equal_brute_force(spark, frequent_words):
    train = [*corpus(1, 40), None, "", "The  the\tTHE"]
    texts = [*corpus(2, 20), None, "", "the unseenword", "the the", " x"]
    model = suffix_tree.fit(spark.createDataFrame([(t,) for t in train], "text string"))
    counts = Counter(t for text in train for t in tokens(text))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    rows = suffix_tree.score(model, docs, frequent_words).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(counts[t] > 0 for t in own))
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_tree_scores_like_a_plain_walk(spark, monkeypatch):
    train, held_out = corpus(3, 300), [*corpus(4, 40), "zebra \x00", ""]
    model = suffix_tree.fit(spark.createDataFrame([(t,) for t in train], "text string"))
    tree, count = model.tree, len(model.tree.chances)
    assert count > 20
    expected = []
    for text in held_out:
        data = suffix_tree.PAD + " ".join(w or "" for w in tokens(text)[:-1]).encode() + b"\n"
        total = 0.0
        for i in range(suffix_tree.DEPTH, len(data)):
            node = 0
            for back in range(1, suffix_tree.DEPTH + 1):
                following = tree.longer[node, tree.symbols[data[i - back]]]
                if following >= count:
                    break
                node = following
            total += tree.chances[node, tree.symbols[data[i]]]
        expected.append(total)
    assert tree.scores(pa.array(held_out)) == pytest.approx(expected, rel=1e-5)
    monkeypatch.setattr(suffix_tree, "BLOCK", 37)
    assert tree.scores(pa.array(held_out)) == pytest.approx(expected, rel=1e-5)


def test_tree_beats_unigrams_where_words_depend_on_each_other(spark):
    model = suffix_tree.fit(spark.createDataFrame([(t,) for t in sentences(3, 300)], "text string"))
    rows = suffix_tree.score(model, spark.createDataFrame([(i, t, "", "") for i, t in enumerate(sentences(4, 40))], SCHEMA)).collect()
    assert sum(r["score"] for r in rows) > 0.5 * sum(r["base_score"] for r in rows)


def test_rare_contexts_count_as_much_as_frequent_ones(spark):
    train = spark.createDataFrame([(t,) for t in corpus(3, 300)], "text string")
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate([*corpus(4, 30), "zebra \x00", "", "theq anz"])], SCHEMA)
    whole, split = suffix_tree.fit(train), suffix_tree.fit(train, frequent_share=0.03)
    assert 1 < len(split.tree.chances) < len(whole.tree.chances) / 2
    expected, found = ({r["doc_id"]: r["score"] for r in suffix_tree.score(m, docs).collect()} for m in (whole, split))
    assert found == pytest.approx(expected, rel=1e-5)


def test_much_other_text_does_not_displace_rare_contexts(spark):
    phrase = "quixotic zephyr"
    train = [*corpus(6, 1) * 12_000, *[phrase] * 15]
    model = suffix_tree.fit(spark.createDataFrame([(t,) for t in train], "text string"))
    row = suffix_tree.score(model, spark.createDataFrame([(1, phrase, "", "")], SCHEMA)).first()
    assert row["score"] > -len(phrase)


def test_probabilities_add_up_to_one(spark):
    tree = suffix_tree.fit(spark.createDataFrame([(t,) for t in corpus(5, 50)], "text string")).tree
    chances = 10.0 ** tree.chances.astype(float)
    never = 256 - (chances.shape[1] - 1)
    assert chances[:, :-1].sum(axis=1) + never * chances[:, -1] == pytest.approx(np.ones(len(chances)), abs=1e-4)


def test_no_training_texts_and_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = suffix_tree.fit(empty)
    row = suffix_tree.score(model, spark.createDataFrame([(1, "a b", "", "")], SCHEMA)).first()
    assert tuple(row)[:4] == (1, 3, 0, 0.0) and row["score"] == pytest.approx(4 * math.log10(1 / 256))
    assert suffix_tree.score(model, empty).count() == 0
