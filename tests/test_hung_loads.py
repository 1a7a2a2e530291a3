"""Alerts for silent loads: raised by other runs' events, withdrawn when the load goes on."""

from __future__ import annotations

import datetime as dt

from wikiload.schemas import COMPLETION_EVENT
from wikiload.streaming import live

START = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_alerts_come_without_events_of_the_hung_run_and_are_withdrawn(spark, scratch):
    runs = spark.createDataFrame([("never", at(0)), ("a", at(0)), ("a", at(0))], "run_id string, started_at timestamp")
    event = lambda id_, run, seconds, pages: {"event_id": id_, "run_id": run, "worker": 0, "start_ts": at(0), "ts": at(seconds), "pages": pages, "arrived_at": at(seconds)}
    batches = [
        [event(1, "a", 5, 10), event(2, "b", 6, None)],
        [event(3, "b", 66, 7)],  # a has been silent for 61 seconds, "never" for 66
        [event(1, "a", 5, 10), event(4, "a", 60, 1), event(3, "b", 66, 7)],  # late and repeated events
        [event(5, "b", 120, 1)],  # a has been silent for just 60 seconds
    ]
    changes = []
    for n, batch in enumerate(batches):
        spark.createDataFrame(batch, COMPLETION_EVENT).coalesce(1).write.mode("append").parquet(str(scratch / "in"))
        for _ in range(2):  # the second start finds nothing new
            progress = live.run_progress(live.event_stream(spark, str(scratch / "in")))
            writer = progress.writeStream.outputMode("update").foreachBatch(live.hung_load_sink(str(scratch / "out"), runs))
            live.run_available(writer, str(scratch / "checkpoint"))
        alerts = spark.read.parquet(str(scratch / "out" / "alerts")).collect()
        changes.append(sorted((r["run_id"], r["raised"]) for r in alerts if r["batch"] == n))
    assert changes == [[], [("a", True), ("never", True)], [("a", False)], []]
    now = live.latest_progress(spark, str(scratch / "out"), runs)
    row = lambda r: (r["run_id"], r["last_ts"].timestamp(), r["alert_ts"].timestamp(), r["pages"])
    assert [row(r) for r in live.hung_loads(now).collect()] == [("never", at(0).timestamp(), at(60).timestamp(), 0)]
    # By the clock, all runs hang; those with enough pages have ended.
    assert sorted(r["run_id"] for r in live.hung_loads(now, target_pages=11, now=at(1000)).collect()) == ["b", "never"]


def test_without_events_nothing_hangs(spark, scratch):
    runs = spark.createDataFrame([("r", at(0))], "run_id string, started_at timestamp")
    assert live.hung_loads(live.latest_progress(spark, str(scratch), runs)).count() == 0
