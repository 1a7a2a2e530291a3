from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikiload.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, number string, target string"


def weigh(sources):
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 60))), ["a", "b", "c", None][min(3, int(rng.exponential(1)))], "", "") for i in range(3000)]
    return spark.createDataFrame([*rows, (None, None, "a", "", ""), (7, "", None, "", "")], SCHEMA)


def test_takes_come_near_targets(spark, docs):
    drawn = mixing.with_draws(docs, "mix", weigh, 1.5, 2.0, shards=5)
    size = mixing.word_count(F.col("text"))
    sums = drawn.groupBy("source").agg(F.sum(size).alias("size"), F.sum(size * F.size("mix.draws")).alias("taken"), F.first("mix.target").alias("target"), F.first("mix.source_size").alias("source_size"), F.max(F.size("mix.draws")).alias("most")).collect()
    order = sorted(sums, key=lambda r: (r["source"] is None, r["source"]))
    assert [r["target"] for r in order] == pytest.approx(mixing.targets([r["size"] for r in order], weigh(order), 1.5, 2.0))
    for r in sums:
        assert r["size"] == r["source_size"] and abs(r["taken"] - r["target"]) <= 60 and r["most"] <= 2
    assert drawn.count() == docs.count()
    again = mixing.with_draws(docs.repartition(3), "mix", weigh, 1.5, 2.0, shards=5)
    assert drawn.exceptAll(again).count() == 0


def test_mixture_shuffles_every_draw_into_its_shard(docs):
    drawn = mixing.with_draws(docs, "mix", weigh, 1.5, 2.0, shards=4)
    rows = mixing.mixture(drawn, "mix", shards=4)
    assert rows.count() == drawn.agg(F.sum(F.size("mix.draws"))).first()[0]
    shares = rows.groupBy("mix.shard").agg(F.avg((F.col("source") == "a").cast("int")).alias("a")).collect()
    assert len(shares) == 4 and np.ptp([r["a"] for r in shares]) < 0.15


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([100, 10, 100], [1, 1, 1], 1.0, 2.0) == pytest.approx([95, 20, 95])
    assert mixing.targets([10, 10], [1, 3], 2.0, 2.0) == pytest.approx([20, 20])
    assert mixing.targets([], [], 1.0, 2.0) == []


def test_shards_split_quotas_exactly():
    quotas = np.array([100, 7, 0, 31])
    parts = [mixing.shard_quotas(s, 9, quotas, 3) for s in range(9)]
    assert (sum(c for _, c in parts) == quotas).all()
    for (first, count), (then, _) in zip(parts, parts[1:]):
        assert (first + count == then).all()
    assert np.ptp([c.sum() for _, c in parts]) <= 9


def test_empty_table(docs):
    assert mixing.with_draws(docs.limit(0), "mix", weigh, 1.5, 2.0).count() == 0
