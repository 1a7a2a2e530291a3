"""Mix sources to target sizes with a splitting tree over blocks.

Every source is cut in blocks of documents, which are put in a random order.
A source's target says how many of its blocks the mix takes, whole passes
over the source first. These quotas are split among the output shards by a
tree: each node deals its quotas to its two halves with a multivariate
hypergeometric draw, so every shard is a fair sample of the mix and the
quotas are met exactly. A shard then takes the next blocks of each source in
the random order and shuffles their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikiload.session import run_dir, write_and_read

BLOCKS_PER_SOURCE = 1024
SHARDS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all sizes by weight, none above ``most`` times its size.

    What a source can't take is shared again by weight among the others.
    """
    out = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), {i for i in range(len(sizes)) if weights[i] > 0}
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        if not full:
            for i in open_:
                out[i] = left * weights[i] / total
            break
        for i in full:
            out[i] = most * sizes[i]
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def shard_quotas(shard: int, shards: int, quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first block, number of blocks) of each source in one shard.

    Walks from the root of the splitting tree to the shard. Each node's draw
    depends on its place only, so all shards agree on it.
    """
    first, low, high = np.zeros_like(quotas), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng((seed, low, high))
        left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            high, quotas = middle, left
        else:
            low, first, quotas = middle, first + left, quotas - left
    return first, quotas


def _passes(target: float, size: int) -> tuple[int, float]:
    """Whole passes over a source, and the words still missing after them."""
    passes = int(target // size) if size else 0
    return passes, target - passes * size


def with_draws(docs: DataFrame, name: str, weigh: Callable[[list], Sequence[float]], share: float, most: float, shards: int = SHARDS, blocks: int = BLOCKS_PER_SOURCE, seed: int = 1) -> DataFrame:
    """How often the mix takes each document, and where it puts it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``weigh`` gets the list
    of sources, sorted by code point with null last, and returns their weights;
    see :func:`targets` for ``share`` and ``most``. The driver holds one total
    per source. Adds a struct column ``name`` to ``docs``: ``source_size`` and
    ``target`` in words, and ``draws``, an array with the ``pass`` and
    ``shard`` of each time the document is taken. A source's last block is cut
    between documents, where its total is nearest to the target. Reruns with
    the same ``seed`` agree. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "mixing")
    order = F.xxhash64("doc_id", F.lit(seed))
    block = F.pmod(F.xxhash64(order), F.lit(blocks)).cast("int")
    sized = docs.select("source", block.alias("block"), order.alias("order"), word_count(F.col("text")).alias("size"))
    cells = write_and_read(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), f"{folder}/cells")
    totals = {r["source"]: r["words"] for r in cells.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s))
    goals = targets([totals[s] for s in sources], list(weigh(sources)), share, most)
    plan = [(i, s, totals[s], goal, *_passes(goal, totals[s])) for i, (s, goal) in enumerate(zip(sources, goals, strict=True))]
    planned = spark.createDataFrame(plan, f"number int, owner {docs.schema['source'].dataType.simpleString()}, source_size bigint, target double, passes bigint, rest double")

    by_chance = Window.partitionBy("number").orderBy(F.xxhash64("number", "block", F.lit(seed)), "block")
    ranked = (
        cells.join(planned, F.col("source").eqNullSafe(F.col("owner")))
        .withColumn("rank", F.row_number().over(by_chance) - 1)
        .withColumn("before", F.sum("words").over(by_chance) - F.col("words"))
        .withColumn("extra", F.col("before") < F.col("rest"))
        .withColumn("partial", F.col("extra") & (F.col("before") + F.col("words") > F.col("rest")))
    )
    ranked = write_and_read(ranked, f"{folder}/ranked")
    counts = ranked.groupBy("number").agg(F.count("*").alias("own_blocks"), F.first("passes").alias("passes"), F.count_if("extra").alias("extra"))
    quotas = np.array([r["passes"] * r["own_blocks"] + r["extra"] for r in counts.orderBy("number").collect()], dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                first, count = shard_quotas(shard, shards, quotas, seed)
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(quotas), shard), "number": np.arange(len(quotas), dtype=np.int32), "first": first, "count": count})

    dealt = spark.range(shards if quotas.any() else 0).mapInArrow(deal, "shard long, number int, first long, count long").where("count > 0")
    places = dealt.select("shard", "number", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias("place"))
    draw = F.struct(F.floor(F.col("place") / F.col("own_blocks")).alias("pass"), "shard")
    taken = places.join(counts, "number").select("number", (F.col("place") % F.col("own_blocks")).alias("rank"), draw.alias("draw"))
    draws = taken.groupBy("number", "rank").agg(F.sort_array(F.collect_list("draw")).alias("draws"))

    last = ranked.where("partial").select("number", F.col("source").alias("owner"), F.col("block").alias("last_block"), (F.col("rest") - F.col("before")).alias("room"))
    in_order = Window.partitionBy("number").orderBy("order")
    inside = sized.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("owner")) & (F.col("block") == F.col("last_block")))  # one row per source
    cuts = inside.withColumn("reached", F.sum("size").over(in_order)).where("reached - size / 2 <= room").groupBy("number").agg(F.max("order").alias("cut"))

    placed = ranked.join(draws, ["number", "rank"], "left").join(cuts, "number", "left")
    fields = F.struct("source", "block", "source_size", "target", "passes", "partial", "cut", F.coalesce("draws", F.array().cast(draws.schema["draws"].dataType)).alias("draws"))
    placed = write_and_read(placed.select(fields.alias(name)), f"{folder}/placed")
    of = placed[name]
    stays = lambda d: ~of["partial"] | (d["pass"] < of["passes"]) | F.coalesce(order <= of["cut"], F.lit(False))
    mixed = F.struct(of["source_size"].alias("source_size"), of["target"].alias("target"), F.filter(of["draws"], stays).alias("draws"))
    return docs.join(placed, docs["source"].eqNullSafe(of["source"]) & (block == of["block"])).select(*(docs[c] for c in docs.columns), mixed.alias(name))


def mixture(drawn: DataFrame, name: str, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """The mix itself: a row for each draw, by shard and shuffled inside it.

    ``drawn`` comes from :func:`with_draws`; its struct ``name`` gives way to
    ``name`` with the ``pass`` and ``shard`` of the row.
    """
    others = [c for c in drawn.columns if c != name]
    rows = drawn.select(*others, F.explode(f"{name}.draws").alias(name))
    chance = F.xxhash64("doc_id", f"{name}.pass", F.lit(seed))
    return rows.repartition(shards, F.col(f"{name}.shard")).sortWithinPartitions(F.col(f"{name}.shard"), chance)
