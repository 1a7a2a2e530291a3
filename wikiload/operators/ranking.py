"""Rank database configurations by their benchmark runs, with the confidence of each speed-up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiload.operators.events import DEFAULT_WORKERS

#: Redraws of all runs; a share of 2.5 % of them is off by 0.2 % as a rule.
REDRAWS = 6000
#: Runs that are redrawn by one task.
BLOCK = 5000
SEED = 11


def counted_rates(runs: DataFrame) -> DataFrame:
    """``config``, ``workers`` and ``rate`` of finished runs that loaded pages in a positive time.

    ``config`` is ``=`` and the configuration's name, or empty for runs without one.
    """
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    workers = F.coalesce("workers", F.lit(DEFAULT_WORKERS)).cast("int")
    return runs.where((F.col("pages") > 0) & (seconds > 0)).select(F.concat_ws("", F.when(F.col("db_config").isNotNull(), F.lit("=")), F.lower(F.trim("db_config"))).alias("config"), workers.alias("workers"), (F.col("pages") / seconds).alias("rate"))


def _redrawn(rows: pa.Table) -> pa.Table:
    """Sums of the rates that each redraw takes from one block of a group.

    All blocks of a group share a generator that deals the draws to them, and
    each has one of its own that picks its runs.
    """
    config, workers, block, sizes = (rows[c][0].as_py() for c in ("config", "workers", "block", "sizes"))
    name = [SEED, workers % (1 << 32), *config.encode()]
    dealt = np.random.default_rng(name).multinomial(sum(sizes), np.array(sizes) / sum(sizes), REDRAWS)[:, block]
    rates = np.sort(rows["rate"].to_numpy())
    picks = np.random.default_rng([*name, block + 1])
    sums = np.array([rates[picks.integers(0, len(rates), n)].sum() for n in dealt.tolist()])
    columns = [pa.array([config] * REDRAWS, pa.string()), pa.array([workers] * REDRAWS, pa.int32()), pa.array(np.arange(REDRAWS, dtype=np.int32)), pa.array(sums / sum(sizes))]
    return pa.table(columns, names=["config", "workers", "redraw", "mean"])


def _speedups(means: DataFrame, by: list[str], baseline: str) -> DataFrame:
    """Geometric mean over the numbers of workers of each configuration's ``mean`` by that of the baseline."""
    base = means.where(F.col("config") == baseline).select("workers", *by, F.col("mean").alias("base"))
    return means.join(base, ["workers", *by]).groupBy("config", *by).agg(F.exp(F.avg(F.log(F.col("mean") / F.col("base")))).alias("speedup"))


def rank_configurations(runs: DataFrame, baseline: str = "pg16-default") -> DataFrame:
    """How many times as fast as ``baseline`` each configuration loads, over all numbers of workers that both have.

    ``runs`` has ``started_at``, ``finished_at``, ``db_config``, ``workers`` and
    ``pages``. ``low`` and ``high`` enclose the middle 95 % of the speed-ups
    found when the runs of each configuration and number of workers are redrawn
    with replacement (bootstrap). Without a shared number of workers all three
    are null. A group with very many runs is redrawn in blocks by several tasks.
    """
    group, baseline = ["config", "workers"], "=" + baseline.strip(" ").lower()
    rates = counted_rates(runs)
    sizes = rates.groupBy(*group).agg(F.count("*").alias("runs"), F.avg("rate").alias("mean"))
    # Blocks are told apart by the rate itself, so reruns redraw the same blocks.
    part = F.pmod(F.xxhash64("rate"), F.ceil(F.col("runs") / BLOCK)).cast("int")
    blocked = rates.join(sizes, group).select(*group, "rate", part.alias("part"))
    parts = blocked.groupBy(*group, "part").agg(F.count("*").alias("n")).groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts"))
    place = F.array_position(F.col("parts.part"), F.col("part")).cast("int") - 1
    dealt = blocked.join(parts, group).select(*group, "rate", place.alias("block"), F.col("parts.n").alias("sizes"))
    redrawn = dealt.groupBy(*group, "block").applyInArrow(_redrawn, "config string, workers int, redraw int, mean double")
    redrawn = redrawn.groupBy(*group, "redraw").agg(F.sum("mean").alias("mean"))
    spread = _speedups(redrawn, ["redraw"], baseline).groupBy("config").agg(F.percentile("speedup", [0.025, 0.975]).alias("ends"))
    total = sizes.groupBy("config").agg(F.sum("runs").alias("runs"))
    ranked = total.join(_speedups(sizes, [], baseline), "config", "left").join(spread, "config", "left")
    one = lambda c: F.when(F.col("config") == baseline, F.lit(1.0)).otherwise(c)
    name = F.when(F.col("config") != "", F.substr("config", F.lit(2)))
    return ranked.select(name.alias("db_config"), "runs", one(F.col("speedup")).alias("speedup"), one(F.col("ends")[0]).alias("low"), one(F.col("ends")[1]).alias("high"))
