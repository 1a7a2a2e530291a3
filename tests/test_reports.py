"""Approximate and projected reports against values worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from wikiload.operators import samples, stats
from wikiload.plans import analyse

START = dt.datetime(2022, 8, 1)
SAMPLES = "run_id string, ts timestamp, pages_ps double, tot_ps double, total_pages bigint, cycle_pages bigint, queue_length bigint"


def logged(run, added, seconds=10):
    """Samples of a run that adds so many pages every ``seconds``."""
    rows, total = [], 0
    for i, pages in enumerate(added, 1):
        total += pages
        rows.append((run, START + dt.timedelta(seconds=i * seconds), pages / seconds, total / (i * seconds), total, pages, None))
    return rows


def test_rate_percentiles(spark):
    rng = random.Random(3)
    runs = {"a": [rng.randrange(10, 9000) for _ in range(300)], "b": [70]}
    df = spark.createDataFrame([r for run, added in runs.items() for r in logged(run, added)], SAMPLES)
    got = {r["run_id"]: (r["p50"], r["p90"], r["p99"]) for r in samples.rate_percentiles(df).collect()}
    for run, added in runs.items():
        rates = sorted(p / 10 for p in added)
        want = [rates[math.ceil(q * len(rates)) - 1] for q in (0.5, 0.9, 0.99)]
        assert all(math.isclose(g, w, rel_tol=1e-3) for g, w in zip(got[run], want, strict=True))


def test_load_eta_of_a_steady_run(spark):
    df = spark.createDataFrame(logged("a", [50] * 25), SAMPLES)
    rows = samples.load_eta(df, 1000).orderBy("ts").collect()
    assert [r["remaining"] for r in rows] == [max(0, 1000 - 50 * i) for i in range(1, 26)]
    done = START + dt.timedelta(seconds=200)
    assert [r["eta_ts"] for r in rows] == [max(done, r["ts"]) for r in rows]
    to_the_end = samples.load_eta(df).orderBy("ts").collect()
    assert {r["eta_ts"] for r in to_the_end} == {START + dt.timedelta(seconds=250)}


def test_events_to_load_log(spark, scratch):
    at = lambda ms: START + dt.timedelta(milliseconds=ms)
    events = [("e1", 100, 10), ("e2", 400, 20), ("e2", 400, 20), ("e3", 1700, 30)]  # e2 came twice
    rows = [(e, "run 1", 0, START, at(ms), pages, at(ms + 5)) for e, ms, pages in events]
    schema = "event_id string, run_id string, worker int, start_ts timestamp, ts timestamp, pages int, arrived_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(scratch / "load_events.parquet"))
    log = analyse.events_to_load_log(spark, str(scratch), out_dir=str(scratch / "logs")).where(F.col("cycle_pages") > 0)
    lines = [r["line"].split(" ", 1) for r in log.orderBy("ts").collect()]
    assert [stamp for stamp, _ in lines] == ["[2022-08-01T00:00:00.500Z]", "[2022-08-01T00:00:02.000Z]"]
    first, last = (json.loads(body) for _, body in lines)
    assert first == {"pages_ps": 60.0, "tot_ps": 60.0, "total_pages": 30, "cycle_pages": 30}
    assert (last["total_pages"], last["cycle_pages"], last["tot_ps"]) == (60, 30, 30.0)


def test_title_collisions(spark):
    rows = [("A", 2), ("A", 1), ("A", 2), ("B", 3), ("B", 3), (None, 4), (None, 5), ("a", 6), ("", 7), ("", 8), ("C", None), ("C", 9)]
    df = spark.createDataFrame(rows, "title string, page_id bigint")
    assert {r["title"]: r["ids"] for r in stats.title_collisions(df).collect()} == {"A": [1, 2], "": [7, 8]}


def test_approximate_distinct_titles(spark):
    both = spark.range(9000).select(F.when(F.col("id") < 6000, "x").otherwise("y").alias("dump"), (F.col("id") % 5000).cast("string").alias("title"))
    rows = both.union(both).union(spark.createDataFrame([("x", None)], "dump string, title string"))
    got = {r["dump"]: r["distinct_titles"] for r in stats.approx_distinct_titles(rows).collect()}
    want = {"x": 5000, "y": 3000, None: 5000}
    assert got.keys() == want.keys()
    assert all(abs(got[d] - n) <= 0.04 * n for d, n in want.items())


def test_text_size_quantiles_count_bytes(spark):
    texts = spark.range(1, 1001).select(F.expr("repeat('é', int(id))").alias("revision_text"))
    rows = texts.union(spark.createDataFrame([(None,)], "revision_text string"))
    assert {r["q"]: r["value"] for r in stats.text_size_quantiles(rows).collect()} == {0.5: 1000, 0.9: 1800, 0.99: 1980, 0.999: 1998}
