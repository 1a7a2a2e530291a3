"""Block-split series helpers against plain whole-series computations."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from wikiload.operators.ordered import max_before, previous_value, running_sum, time_block


def _series(spark, n=400, runs=("hot", "a", "b")):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        run = runs[0] if i % 3 else rng.choice(runs)  # most rows in one run
        rows.append((run, base + dt.timedelta(seconds=rng.randint(0, 20000), microseconds=i), rng.randint(0, 9)))
    return spark.createDataFrame(rows, "run string, ts timestamp, v bigint"), rows


def test_running_sum_and_previous_value_cross_blocks(spark):
    df, rows = _series(spark)
    block = time_block(F.col("ts"), 60)  # many small blocks
    got = {(r["run"], r["ts"]): r["total"] for r in running_sum(df, ["run"], ["ts"], "v", "total", block).collect()}
    prev = {(r["run"], r["ts"]): r["prev"] for r in previous_value(df, ["run"], ["ts"], "ts", "prev", block).collect()}
    for run in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == run), key=lambda r: r[1])
        total = 0
        last = None
        for _, ts, v in ordered:
            total += v
            assert got[(run, ts)] == total
            assert prev[(run, ts)] == last
            last = ts


def test_max_before_is_strict(spark):
    rows = [(i, i // 2, 10 * i) for i in range(50)]  # pairs share a position
    df = spark.createDataFrame(rows, "id int, pos bigint, value bigint")
    got = {r["id"]: r["seen"] for r in max_before(df, F.col("pos") * 1_000_000, "value", "seen", 3).collect()}
    for i, pos, _ in rows:
        earlier = [v for _, p, v in rows if p < pos]
        assert got[i] == (max(earlier) if earlier else None)
