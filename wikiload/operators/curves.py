"""Curves of load runs: reduced to a plot's width, and split into phases of steady speed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiload.operators.events import counted_events

PHASES = "run_id string, phase int, first_minute bigint, last_minute bigint, pages bigint, pages_ps double"


def plotted_points(points: DataFrame, width: int = 1000) -> DataFrame:
    """The points of each curve that are seen in a plot of ``width`` pixels.

    ``points`` has ``run_id``, ``curve``, ``ts`` and ``value``; null values are
    left out. A curve's time is cut in ``width`` equal columns (``pixel``), and
    each keeps its first, last, lowest and highest point. Every step is an
    aggregation with partial results, so a curve of any length is spread over
    all tasks.
    """
    points = points.where(F.col("value").isNotNull())
    at = F.unix_micros("ts")
    ends = points.groupBy("run_id", "curve").agg(F.min(at).alias("begin"), F.max(at).alias("end"))
    column = F.expr(f"((unix_micros(ts) - begin) * {width}) div nullif(end - begin, 0)")
    pixel = F.when(F.col("begin") == F.col("end"), 0).otherwise(F.least(column, F.lit(width - 1))).cast("int")
    kept = points.join(ends, ["run_id", "curve"]).groupBy("run_id", "curve", pixel.alias("pixel")).agg(
        F.array(
            F.min(F.struct("ts", "value")),
            F.max(F.struct("ts", "value")),
            F.min_by(F.struct("ts", "value"), F.struct("value", "ts")),
            F.min_by(F.struct("ts", "value"), F.struct(-F.col("value"), "ts")),
        ).alias("kept")
    )
    return kept.select("run_id", "curve", "pixel", F.explode(F.array_distinct("kept")).alias("p")).select("run_id", "curve", "pixel", "p.*")


def phase_borders(values: np.ndarray) -> list[int]:
    """Where the phases of least cost begin, and the end of the last.

    The cost is the squared distance of all values from the mean of their
    phase, and a price for each phase that grows with the noise between
    neighbours. A begin that is dearer than the best split up to some point,
    even without the price of a further phase, can't be part of a later best
    split and is given up, so a long series takes little more than one pass.
    """
    n = len(values)
    price = 2 * float(np.mean(np.diff(values.astype(float)) ** 2)) * np.log(n) if n > 1 else 0.0
    centred = values - np.round(values.mean())
    sums, squares = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (centred, centred.astype(float) ** 2))
    slack = 1e-9 * (1 + squares[-1])
    best, count, previous = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    begins = np.empty(0, np.int64)

    def path(end: int) -> list[int]:
        found = [end]
        while end:
            end = int(previous[end])
            found.append(end)
        return found[::-1]

    for end in range(1, n + 1):
        begins = np.append(begins, end - 1)
        costs = best[begins] + squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        equal = begins[costs <= costs.min() + slack]
        equal = equal[count[equal] == count[equal].min()]
        previous[end] = equal[0] if len(equal) == 1 else min(equal.tolist(), key=path)
        best[end], count[end] = costs.min() + price, count[previous[end]] + 1
        begins = begins[costs <= best[end] + slack]
    return path(n)


def _phases(minutes: pa.Table) -> pa.Table:
    at, pages = minutes["minute"].to_numpy(), minutes["pages"].to_numpy()
    values = np.zeros(at.max() + 1, dtype=np.int64)
    values[at] = pages
    borders = np.array(phase_borders(values))
    sums = np.add.reduceat(values, borders[:-1])
    columns = [
        pa.array([minutes["run_id"][0].as_py()] * len(sums), pa.string()),
        pa.array(np.arange(1, len(sums) + 1), pa.int32()),
        pa.array(borders[:-1]),
        pa.array(borders[1:] - 1),
        pa.array(sums),
        pa.array(sums / (60.0 * np.diff(borders))),
    ]
    return pa.table(columns, names=["run_id", "phase", "first_minute", "last_minute", "pages", "pages_ps"])


def load_phases(events: DataFrame) -> DataFrame:
    """Phases of steady speed of every run, from its completion events.

    Events are first summed up by minute since the run's start (earlier ones
    count for the first minute), so a task gets one number for each minute of a
    run, however many events it has.
    """
    minute = F.greatest(F.lit(0), F.floor((F.unix_micros("ts") - F.unix_micros("start_ts")) / F.lit(60_000_000))).cast("bigint")
    per_minute = counted_events(events).groupBy("run_id", minute.alias("minute")).agg(F.sum("pages").alias("pages"))
    return per_minute.groupBy("run_id").applyInArrow(_phases, PHASES)
