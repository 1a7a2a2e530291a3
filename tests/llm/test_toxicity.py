from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wikiload.llm import toxicity

SCHEMA = "doc_id bigint, text string, toxic string"


def corpus(seed, n):
    """Made-up texts: some hold an insult, and some of those a threat as well."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = [*rng.choice([f"plain{j}" for j in range(40)], 30)]
        insult = rng.random() < 0.4
        threat = insult and rng.random() < 0.5
        words += ["fool"] * insult + ["beware"] * threat
        rows.append((i, " ".join(rng.permutation(words)), int(insult), int(threat)))
    return rows


def test_predicts_held_out_categories(spark):
    train, held_out = corpus(1, 600), corpus(2, 200)
    docs = spark.createDataFrame([(r[0], r[1], "clash") for r in train] + [(None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in train] + [(None, 1, 1), (0, None, 1)], "doc_id bigint, insult int, threat int")
    chain = toxicity.fit(docs, labels, ["insult", "threat"])
    assert chain.earlier[0].tolist() == [0, 0]
    texts = spark.createDataFrame([(r[1], r[2], r[3]) for r in held_out], "text string, insult int, threat int")
    scored = texts.withColumn("p", toxicity.score(chain, F.col("text"))).collect()
    assert np.mean([(r["p"][0] > 0.5, r["p"][1] > 0.5) == (r["insult"] == 1, r["threat"] == 1) for r in scored]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("plain1 " * 300_000,)], "text string")
    assert all(r["p"][0] < 0.5 for r in odd.select(toxicity.score(chain, F.col("text")).alias("p")).collect())


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], SCHEMA)
    chain = toxicity.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"), ["toxic"])
    assert docs.select(toxicity.score(chain, F.col("text")).alias("p")).first()["p"] == [0.0]


def test_texts_without_words_are_never_flagged(spark):
    rows = [(i, f"word{i % 7} and more", 1) for i in range(60)]
    chain = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, text string, x int"), spark.createDataFrame([(i, 1) for i in range(60)], "doc_id bigint, toxic int"), ["toxic"])
    odd = spark.createDataFrame([(None,), ("",), (" .,",)], "text string")
    assert [r["p"] for r in odd.select(toxicity.score(chain, F.col("text")).alias("p")).collect()] == [[0.0]] * 3
