"""Completion-event operators against plain whole-series computations."""

from __future__ import annotations

import datetime as dt
import random

from wikiload.operators import events as ev

EVENTS = "event_id bigint, run_id string, worker int, start_ts timestamp, ts timestamp, pages bigint, arrived_at timestamp"


def _events(spark):
    # Made-up events: one hot run, a worker that goes quiet while the others
    # go on, a stretch where every worker stops, null workers and redelivered
    # copies of some events.
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    n = 0
    for run, workers in (("hot", [1, 2, 3, None]), ("small", [1])):
        t = 0.0
        while t < 4000:
            t += rng.choice([0.5, 1, 2, 5, 30, 90])
            if 1500 < t < 1700:
                continue  # the whole run stands still
            worker = rng.choice(workers)
            if worker == 2 and 2500 < t < 2800:
                continue  # one connection is stuck
            n += 1
            ts = base + dt.timedelta(seconds=t)
            row = (n, run, worker, base, ts, rng.randint(1, 1000), ts + dt.timedelta(seconds=rng.randint(0, 5)))
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    return spark.createDataFrame(rows, EVENTS), rows


def test_worker_stalls_against_brute_force(spark):
    df, rows = _events(spark)
    got = sorted(
        (r["run_id"], r["worker"] if r["worker"] is not None else -1, r["stall_start"], r["stall_end"], r["run_stalled"])
        for r in ev.worker_stalls(df, gap_seconds=60.0, block_seconds=300).collect()
    )
    want = []
    for run in {r[1] for r in rows}:
        run_times = sorted({r[4] for r in rows if r[1] == run})
        for worker in {r[2] for r in rows if r[1] == run}:
            times = sorted({r[4] for r in rows if r[1] == run and r[2] == worker})
            for a, b in zip(times, times[1:]):
                if (b - a).total_seconds() > 60:
                    inside = any(a < t < b for t in run_times)
                    want.append((run, worker if worker is not None else -1, a, b, not inside))
    want.sort()
    assert got == want
    assert any(w[-1] for w in want) and any(not w[-1] for w in want)
    assert any(w[1] == -1 for w in want)
