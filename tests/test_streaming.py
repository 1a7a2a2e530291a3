"""Streaming jobs over small made-up event files equal their batch versions,
also across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random
from wikiload.operators import events as ev
from wikiload.schemas import COMPLETION_EVENT
from wikiload.streaming import live


def _events(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        run = "hot" if i % 4 else "cold"
        ts = start + dt.timedelta(seconds=i * 20 + rng.randint(0, 5))
        arrived = ts + dt.timedelta(seconds=rng.choice([1, 2, 3, 1800]))
        pages = rng.choice([None, 0, 5, 50, 100])
        rows.append((i, run, i % 3, start, ts, pages, arrived))
    rows += rows[:30]  # redelivered copies
    return spark.createDataFrame(rows, COMPLETION_EVENT), rows


def _land(df, folder, order, parts):
    ordered = sorted(df.collect(), key=lambda r: r[order])
    size = len(ordered) // parts + 1
    spark = df.sparkSession
    for p in range(parts):
        chunk = ordered[p * size : (p + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, COMPLETION_EVENT).coalesce(1).write.parquet(f"{folder}/part-{p:03d}")


def _run_twice(spark, scratch, order, build, mode="update", sink=None, on_disk=False):
    df, _ = _events(spark)
    _land(df, str(scratch / "parts"), order, 4)
    landed = scratch / "landing"
    landed.mkdir()
    parts = sorted(os.listdir(scratch / "parts"))
    for upto in (2, 4):
        for part in parts[:upto]:
            for name in os.listdir(scratch / "parts" / part):
                target = landed / f"{part}-{name}"
                if name.endswith(".parquet") and not target.exists():
                    os.link(scratch / "parts" / part / name, target)
        stream = build(live.event_stream(spark, str(landed)))
        writer = stream.writeStream.outputMode(mode)
        writer = sink(writer) if sink else writer.foreachBatch(live.batch_folder_sink(str(scratch / "out")))
        live.run_available(writer, str(scratch / "checkpoint"), on_disk)
    return df


def test_live_throughput_equals_batch(spark, scratch):
    df = _run_twice(spark, scratch, "arrived_at", lambda s: live.live_throughput(s, 600, "2 hours"))
    got = sorted(live.latest(spark, str(scratch / "out"), ["run_id", "window_start"]).select("run_id", "window_start", "pages").collect())
    batch = ev.progress_samples(df, "600 seconds").select("run_id", "ts", "pages").collect()
    want = sorted((r["run_id"], r["ts"] - dt.timedelta(seconds=600), r["pages"]) for r in batch)
    assert [tuple(r) for r in got] == want


def test_run_totals_equal_batch(spark, scratch):
    df = _run_twice(spark, scratch, "arrived_at", live.run_totals)
    got = {r["run_id"]: (r["pages"], r["batches"]) for r in live.latest(spark, str(scratch / "out"), ["run_id"]).collect()}
    want = {r["run_id"]: (r["pages"], r["batches"]) for r in ev.run_rates(df).collect()}
    assert got == want


def test_stall_alerts_equal_batch(spark, scratch):
    df = _run_twice(
        spark, scratch, "ts", lambda s: live.stall_alerts(s, 30.0), mode="append",
        sink=lambda w: w.format("parquet").option("path", str(scratch / "alerts")),
    )
    got = sorted(tuple(r) for r in spark.read.parquet(str(scratch / "alerts")).collect())
    want = sorted(tuple(r) for r in ev.load_stalls(df, 30.0).collect())
    assert got == want and len(got) > 0


def test_dedupe_stream_equals_batch(spark, scratch):
    df = _run_twice(
        spark, scratch, "arrived_at", live.dedupe_stream, mode="append",
        sink=lambda w: w.format("parquet").option("path", str(scratch / "dedup")),
    )
    got = sorted(tuple(r) for r in spark.read.parquet(str(scratch / "dedup")).collect())
    want = sorted(tuple(r) for r in ev.dedupe_events(df).collect())
    assert got == want


def test_state_is_kept_on_disk(spark, scratch):
    df = _run_twice(spark, scratch, "arrived_at", live.run_progress, on_disk=True)
    saved = {p.suffix for p in (scratch / "checkpoint" / "state").rglob("[0-9]*") if p.is_file()}
    assert ".changelog" in saved and ".delta" not in saved  # only what a batch changed, not a map of everything
    assert not any(spark.conf.get(key, None) for key in live.STATE_STORE)
    got = {r["run_id"]: r["pages"] for r in live.latest(spark, str(scratch / "out"), ["run_id"]).collect()}
    assert got == {r["run_id"]: r["pages"] for r in ev.run_rates(df).collect()}


def test_late_rows_are_counted_over_all_batches(spark, scratch):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    day = dt.datetime(2024, 1, 2)
    # A watermark drops rows from the second batch after the one that raised it.
    batches = [(day, 4), (day, 1), (day - dt.timedelta(days=1), 3), (day - dt.timedelta(hours=5), 2), (day, 1)]
    for batch, (when, rows) in enumerate(batches):
        events = [(batch * 10 + i, "r", 1, day, when, 5, day) for i in range(rows)]
        spark.createDataFrame(events, COMPLETION_EVENT).coalesce(1).write.mode("append").parquet(str(scratch / "in"))
    stream = live.live_throughput(live.event_stream(spark, str(scratch / "in")), 3600, "10 minutes")
    writer = stream.writeStream.outputMode("update").foreachBatch(live.batch_folder_sink(str(scratch / "out")))
    try:
        assert live.run_counting_late(spark, writer, str(scratch / "checkpoint")) == 5
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert [r["pages"] for r in live.latest(spark, str(scratch / "out"), ["run_id", "window_start"]).collect()] == [30]


def test_small_landed_files_share_a_batch(spark, scratch):
    df, _ = _events(spark)
    _land(df, str(scratch / "parts"), "arrived_at", 4)
    stream = live.run_progress(live.event_stream(spark, str(scratch / "parts" / "*"), files_per_trigger=None))
    sink = live.batch_folder_sink(str(scratch / "out"))
    live.run_available(stream.writeStream.outputMode("update").foreachBatch(sink), str(scratch / "checkpoint"))
    assert [p.name for p in (scratch / "out").iterdir()] == ["batch=0"]
    got = {r["run_id"]: r["pages"] for r in spark.read.parquet(str(scratch / "out")).collect()}
    assert got == {r["run_id"]: r["pages"] for r in ev.run_rates(df).collect()}
