from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikiload.operators import curves, ranking
from wikiload.plans import analyse


def plain_points(points, width):
    """Points of one curve that a plot keeps, column by column."""
    points = sorted(points)
    begin, end = points[0][0], points[-1][0]
    columns = defaultdict(list)
    for ts, value in points:
        columns[min(width - 1, (ts - begin) * width // (end - begin)) if end > begin else 0].append((ts, value))
    kept = set()
    for pixel, own in columns.items():
        for p in (own[0], own[-1], min(own, key=lambda p: (p[1], p[0])), min(own, key=lambda p: (-p[1], p[0]))):
            kept.add((pixel, *p))
    return kept


def test_plot_keeps_the_outline(spark):
    rng = np.random.default_rng(2)
    series = {"long": [(int(t), float(rng.integers(0, 9))) for t in sorted(rng.choice(10**7, 3000, replace=False))], "short": [(5, 1.0), (8, 0.0), (9, 1.0)], "one": [(7, 2.0)]}
    rows = [(r, "c", t, v) for r, s in series.items() for t, v in s] + [("long", "c", 10**8, None)]
    points = spark.createDataFrame(rows, "run_id string, curve string, us bigint, value double").withColumn("ts", F.timestamp_micros("us")).drop("us")
    found = defaultdict(set)
    for r in curves.plotted_points(points, 40).select("run_id", "pixel", F.unix_micros("ts").alias("us"), "value").collect():
        found[r[0]].add(tuple(r[1:]))
    assert found == {r: plain_points(s, 40) for r, s in series.items()}


def plain_borders(values):
    """The cheapest of all splits; among equal ones the fewest phases, then the earliest borders."""
    n = len(values)
    price = 4 * np.mean(np.diff(values) ** 2) / 2 * np.log(n) if n > 1 else 0
    found = []
    for phases in range(1, n + 1):
        for inner in combinations(range(1, n), phases - 1):
            b = [0, *inner, n]
            cost = sum(((values[i:j] - values[i:j].mean()) ** 2).sum() for i, j in zip(b, b[1:], strict=False)) + price * phases
            found.append((round(cost, 6), phases, b))
    return min(found)[2]


def test_phases_are_the_cheapest_split():
    rng = np.random.default_rng(4)
    series = [np.array(s) for s in ([5], [0, 0, 0], [1, 1, 9, 9], [0, 4, 0, 4, 0])]
    series += [np.concatenate([rng.integers(0, 3, k) + level for k, level in zip(rng.integers(1, 5, 3), rng.integers(0, 60, 3), strict=True)]) for _ in range(60)]
    for values in series:
        assert curves.phase_borders(values) == plain_borders(values), values


def test_phases_cover_every_minute(spark, data_dir):
    rows = analyse.load_phases(spark, str(data_dir / "sf0.001")).orderBy("run_id", "phase").collect()
    events = spark.read.parquet(str(data_dir / "sf0.001" / "load_events.parquet")).dropDuplicates(["event_id"])
    pages = {r[0]: r[1] or 0 for r in events.groupBy("run_id").agg(F.sum("pages")).collect()}
    found = defaultdict(list)
    for r in rows:
        found[r["run_id"]].append(r)
    assert {run: sum(r["pages"] for r in own) for run, own in found.items()} == pages
    for own in found.values():
        assert [r["first_minute"] for r in own] == [0, *(r["last_minute"] + 1 for r in own[:-1])]


@pytest.mark.parametrize("block", [3, 5000])
def test_speedups_and_their_spread(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK", block)
    rng = np.random.default_rng(9)
    rates = {(c, w): rng.normal(level * w, 0.2 * level * w, 12).clip(1) for c, level in (("base", 50), ("fast", 80)) for w in (2, 4)} | {("alone", 16): np.array([5.0])}
    rows = [(0.0, 1000.0, f" {c.upper()} ", None if w == 2 else w, int(1000 * r)) for (c, w), own in rates.items() for r in own]
    rows += [(0.0, None, "fast", 2, 10), (0.0, 0.0, "fast", 2, 10), (0.0, 9.0, "fast", 2, 0), (0.0, 9.0, None, 2, 900)]  # the last has no name
    runs = spark.createDataFrame(rows, "a double, b double, db_config string, workers int, pages bigint")
    runs = runs.select(F.timestamp_seconds("a").alias("started_at"), F.timestamp_seconds("b").alias("finished_at"), "db_config", "workers", "pages")
    found = {r["db_config"]: r for r in ranking.rank_configurations(runs, "Base").collect()}
    exact = {k: np.floor(1000 * v) / 1000 for k, v in rates.items()}
    speedup = np.exp(np.mean([np.log(exact["fast", w].mean() / exact["base", w].mean()) for w in (2, 4)]))
    drawn = {k: rng.choice(v, (40_000, len(v))).mean(axis=1) for k, v in exact.items()}
    spread = np.exp(np.mean([np.log(drawn["fast", w] / drawn["base", w]) for w in (2, 4)], axis=0))
    fast = found["fast"]
    assert (fast["runs"], fast["speedup"]) == (24, pytest.approx(speedup))
    assert 0.015 <= (spread <= fast["low"]).mean() <= 0.035 and 0.015 <= (spread >= fast["high"]).mean() <= 0.035
    assert tuple(found["base"])[1:] == (24, 1, 1, 1) and tuple(found["alone"])[1:] == (1, None, None, None)
