"""Throughput models on small made-up series: brute force and held-out runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wikiload.plans import models

BASE = dt.datetime(2024, 1, 1)


def test_minute_rates_against_brute_force(spark):
    rng = random.Random(1)
    rows = [("r", BASE + dt.timedelta(seconds=rng.uniform(0, 600)), rng.randint(0, 50)) for _ in range(300)]
    got = {(r["run_id"], r["ts"]): r["rate"] for r in models.minute_rates(spark.createDataFrame(rows, "run_id string, ts timestamp, pages bigint")).collect()}
    want: dict = {}
    for run, ts, pages in rows:
        minute = (ts - BASE).total_seconds() // 60
        end = BASE + dt.timedelta(minutes=minute + 1)
        want[(run, end)] = want.get((run, end), 0) + pages
    assert got == {k: v / 60.0 for k, v in want.items()}


def _trailing_first(rates, points, share):
    n = len(rates)
    second_half = sorted(r for i, r in enumerate(rates) if i / (n - 1) >= 0.5)
    steady = second_half[(len(second_half) + 1) // 2 - 1]
    for i in range(n):
        window = rates[max(0, i - points + 1) : i + 1]
        if sum(window) / len(window) >= share * steady:
            return i, steady
    return None, steady


def test_warmup_end_against_brute_force(spark):
    # Made-up runs: a slow linear ramp, a fast one, and a flat run.
    series = {
        "ramp": [10.0 * (i + 1) for i in range(10)] + [100.0] * 31,
        "fast": [50.0, 95.0] + [100.0 + (i % 3) for i in range(21)],
        "flat": [40.0] * 15,
    }
    rows = [(run, BASE + dt.timedelta(minutes=i + 1), r) for run, rates in series.items() for i, r in enumerate(rates)]
    df = spark.createDataFrame(rows, "run_id string, ts timestamp, rate double")
    got = {r["run_id"]: r for r in models.warmup_end(df, window_points=5, share=0.9).collect()}
    for run, rates in series.items():
        i, steady = _trailing_first(rates, 5, 0.9)
        assert got[run]["steady_rate"] == steady
        assert got[run]["warmup_end_ts"] == BASE + dt.timedelta(minutes=i + 1)
        assert got[run]["warmup_s"] == pytest.approx(60.0 * i)


def test_throughput_model_predicts_held_out_runs(spark):
    # Made-up runs whose rate is exactly linear in workers plus a
    # configuration offset; two runs are held out of the fit.
    offsets = {"default": 0.0, "tuned": 250.0, "unlogged": 600.0}
    runs = []
    for i, (cfg, workers) in enumerate((c, w) for c in offsets for w in (1, 2, 4, 8, 16)):
        runs.append((f"run{i}", cfg, float(workers), 120.0 * workers + offsets[cfg] + 30.0))
    df = spark.createDataFrame(runs, "run_id string, db_config string, workers double, rate double")
    held = ["run3", "run11"]
    model = models.fit_throughput(df.where(~F.col("run_id").isin(held)))
    got = {r["run_id"]: (r["rate"], r["predicted_rate"]) for r in model.transform(df.where(F.col("run_id").isin(held))).collect()}
    for run in held:
        rate, predicted = got[run]
        assert predicted == pytest.approx(rate, rel=1e-3)


def test_rate_anomalies_against_brute_force(spark):
    rng = random.Random(4)
    rows, cfg = [], []
    for run, config, level in (("a", "default", 100.0), ("b", "default", 100.0), ("c", "tuned", 400.0)):
        cfg.append((run, config))
        for i in range(41):
            rate = level + rng.uniform(-5, 5)
            if i in (7, 30):
                rate = level * 3  # made-up spikes
            rows.append((run, BASE + dt.timedelta(seconds=i), rate))
    rates = spark.createDataFrame(rows, "run_id string, ts timestamp, pages_ps double")
    runs = spark.createDataFrame(cfg, "run_id string, db_config string")
    got = {(r["run_id"], r["ts"]): r["anomalous"] for r in models.rate_anomalies(rates, runs, threshold=5.0).collect()}

    def lower_median(values):
        ordered = sorted(values)
        return ordered[(len(ordered) + 1) // 2 - 1]

    by_cfg = {c: [r for r in rows if dict(cfg)[r[0]] == c] for c in {"default", "tuned"}}
    for group in by_cfg.values():
        med = lower_median(r[2] for r in group)
        mad = lower_median(abs(r[2] - med) for r in group)
        for run, ts, rate in group:
            assert got[(run, ts)] == (abs(rate - med) / max(mad, 1e-9) > 5.0)
    assert sum(got.values()) == 6
