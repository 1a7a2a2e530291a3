from __future__ import annotations

from collections import Counter

import numpy as np

from wikiload.llm import language, linear

WORDS = {"en": "the of and with house street water", "de": "der die und nicht straße über wasser", "el": "και το νερό σπίτι δρόμος είναι"}


def texts(seed, n):
    rng = np.random.default_rng(seed)
    return [(" ".join(rng.choice(words.split(), 12)), lang) for lang, words in WORDS.items() for _ in range(n)]


def test_learns_languages_and_answers_odd_texts(spark):
    train = [*texts(1, 40), (None, "en"), ("no label", None), ("", "de")]
    model = language.fit(spark.createDataFrame(train, "text string, lang string"))
    assert model.languages == ["de", "el", "en"]
    odd = [(None, "und"), ("", "und"), ("123 !?", "und"), ("the water " * 200_000, "en")]
    held_out = spark.createDataFrame([*texts(2, 20), *odd], "text string, lang string")
    rows = held_out.select("lang", language.predict(model, held_out["text"]).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in rows)


def test_no_labelled_text(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    docs = spark.createDataFrame([("words",)], "text string")
    assert docs.select(language.predict(language.fit(empty), docs["text"]).alias("p")).first()["p"]["lang"] == "und"


def test_ngrams_of_long_texts_are_counted_once(monkeypatch):
    text = "abcd efgh é " * 5
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "BLOCK_CHARS", 7)
    assert np.array_equal(language.ngram_counts(text), whole)
    assert whole.sum() == sum(len(text) - n for n in range(3))
    assert Counter(text).most_common(1)[0][1] <= whole.max()


def test_l1_penalty_gives_zero_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    rows = linear.stack([([int(y), int(rng.integers(2, 50))], [1.0, 1.0]) for y in labels])
    weights = linear.train(rows, labels, 2, 50, l1=3.0)
    assert (weights[2:50] == 0).mean() > 0.5
    assert (linear.softmax(rows.dot(weights) + weights[-1]).argmax(axis=1) == labels).all()
