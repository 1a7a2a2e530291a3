"""Operators on completion events: one row per committed insert batch.

Events may be redelivered (a copy repeats the whole row), so every count
starts from :func:`dedupe_events`. Null page counts count as 0. Runs are
small tables (one row per run) joined to per-run aggregates; the event table
itself is only ever shuffled on ``event_id`` or after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikiload.operators.ordered import max_before, previous_value, running_sum, time_block

DEFAULT_WORKERS = 2


def dedupe_events(events: DataFrame) -> DataFrame:
    """Each event once; copies of an event are identical, so any is kept."""
    return events.dropDuplicates(["event_id"])


def counted_events(events: DataFrame) -> DataFrame:
    """Deduplicated events with null pages counted as 0."""
    return dedupe_events(events).withColumn("pages", F.coalesce(F.col("pages"), F.lit(0)).cast("bigint"))


def progress_samples(events: DataFrame, interval: str = "500 milliseconds", block_seconds: int = 86400) -> DataFrame:
    """Cumulative finished pages per run in epoch-aligned tumbling buckets.

    One row per run and non-empty bucket: ``ts`` (bucket end), ``pages`` in
    the bucket, ``total_pages`` up to and including it, and the run's
    ``start_ts``. Partial sums are combined map-side before the shuffle.
    """
    buckets = (
        counted_events(events)
        .groupBy("run_id", F.window("ts", interval).alias("w"))
        .agg(F.sum("pages").alias("pages"), F.min("start_ts").alias("start_ts"))
        .select("run_id", F.col("w.end").alias("ts"), "pages", "start_ts")
    )
    return running_sum(buckets, ["run_id"], ["ts"], "pages", "total_pages", time_block(F.col("ts"), block_seconds))


def aligned_progress(events: DataFrame, block_seconds: int = 86400) -> DataFrame:
    """Progress per run on an elapsed-seconds axis from the run's start.

    ``elapsed_s`` is whole seconds from ``start_ts`` to ``ts`` rounded down
    (negative for clock skew). One row per run and second with events.
    """
    elapsed = F.floor((F.unix_micros("ts") - F.unix_micros("start_ts")) / F.lit(1_000_000)).cast("bigint")
    per_second = counted_events(events).groupBy("run_id", elapsed.alias("elapsed_s")).agg(F.sum("pages").alias("pages"))
    block = F.floor(F.col("elapsed_s") / F.lit(block_seconds)).cast("bigint")
    return running_sum(per_second, ["run_id"], ["elapsed_s"], "pages", "total_pages", block).select(
        "run_id", "elapsed_s", "pages", "total_pages"
    )


def run_rates(events: DataFrame) -> DataFrame:
    """Per run with events: pages, start, last event time and overall rate.

    ``rate`` is pages per second from ``start_ts`` to the latest event
    ``ts``; null when that span is not positive.
    """
    per_run = counted_events(events).groupBy("run_id").agg(
        F.sum("pages").alias("pages"),
        F.min("start_ts").alias("start_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("batches"),
    )
    seconds = (F.unix_micros("last_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000.0)
    return per_run.withColumn("rate", F.when(seconds > 0, F.col("pages") / seconds))


def _with_config(rates: DataFrame, runs: DataFrame) -> DataFrame:
    cfg = runs.select(
        "run_id",
        F.col("db_config").alias("db_config_raw"),
        F.lower(F.trim(F.col("db_config"))).alias("db_config"),
        F.coalesce(F.col("workers"), F.lit(DEFAULT_WORKERS)).cast("int").alias("workers"),
    )
    return rates.join(cfg, "run_id", "left")


def compare_configurations(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per database configuration (trimmed, lower-cased): runs, pages, best
    and mean overall rate of its runs that have events."""
    return (
        _with_config(run_rates(events), runs)
        .groupBy("db_config")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("pages").alias("total_pages"),
            F.max("rate").alias("best_rate"),
            F.avg("rate").alias("mean_rate"),
        )
    )


def configuration_speedup(runs: DataFrame, baseline: str = "pg16-default") -> DataFrame:
    """How much faster each configuration loads than ``baseline`` with as many
    workers, and Welch's t statistic of that difference.

    ``runs`` has ``started_at``, ``finished_at``, ``db_config``, ``workers`` and
    ``pages``; unfinished runs and those without pages or a positive duration
    don't count. ``speedup`` is null without a baseline rate, ``t`` also for the
    baseline itself, with fewer than two runs on a side or without any spread.
    """
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    groups = (
        runs.where(F.col("pages").isNotNull() & (seconds > 0))
        .select(
            F.lower(F.trim("db_config")).alias("db_config"),
            F.coalesce("workers", F.lit(DEFAULT_WORKERS)).cast("int").alias("workers"),
            (F.col("pages") / seconds).alias("rate"),
        )
        .groupBy("db_config", "workers")
        .agg(F.count("rate").alias("runs"), F.avg("rate").alias("mean_rate"), (F.var_samp("rate") / F.count("rate")).alias("error"))
    )
    # One row per configuration and worker count, so the window is small.
    is_baseline = F.col("db_config").eqNullSafe(baseline.strip(" ").lower())
    base = F.max(F.when(is_baseline, F.struct("mean_rate", "error"))).over(Window.partitionBy("workers"))
    error = F.col("error") + F.col("base.error")
    return groups.withColumn("base", base).select(
        "db_config",
        "workers",
        "runs",
        "mean_rate",
        F.when(F.col("base.mean_rate") != 0, F.col("mean_rate") / F.col("base.mean_rate")).alias("speedup"),
        F.when(~is_baseline & (error > 0), (F.col("mean_rate") - F.col("base.mean_rate")) / F.sqrt(error)).alias("t"),
    )


def worker_scaling(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per worker count (null read as 2): runs, mean rate, rate per worker."""
    return (
        _with_config(run_rates(events), runs)
        .withColumn("workers", F.coalesce(F.col("workers"), F.lit(DEFAULT_WORKERS)))
        .groupBy("workers")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("rate").alias("mean_rate"))
        .withColumn("rate_per_worker", F.col("mean_rate") / F.col("workers"))
    )


def worker_balance(events: DataFrame) -> DataFrame:
    """Pages and batches per run and worker, and the worker's share."""
    per_worker = counted_events(events).groupBy("run_id", "worker").agg(
        F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("batches")
    )
    # One row per (run, worker): a per-run window here is small.
    run_pages = F.sum("pages").over(Window.partitionBy("run_id"))
    return per_worker.withColumn("share", F.when(run_pages != 0, F.col("pages") / run_pages))


def fastest_runs(events: DataFrame, runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` runs with the highest overall rate, ties by run id."""
    rated = _with_config(run_rates(events), runs).where(F.col("rate").isNotNull())
    top = rated.orderBy(F.col("rate").desc(), F.col("run_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("rate").desc(), F.col("run_id").asc())).cast("int").alias("rank"),
        "run_id",
        F.col("db_config_raw").alias("db_config"),
        F.coalesce(F.col("workers"), F.lit(DEFAULT_WORKERS)).cast("int").alias("workers"),
        "pages",
        "rate",
    )


def load_stalls(events: DataFrame, gap_seconds: float = 60.0, block_seconds: int = 3600) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive distinct event
    times of a run: ``stall_start``, ``stall_end`` and ``seconds``."""
    times = dedupe_events(events).select("run_id", "ts").distinct()
    with_prev = previous_value(times, ["run_id"], ["ts"], "ts", "prev_ts", time_block(F.col("ts"), block_seconds))
    seconds = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)
    return with_prev.where(seconds > gap_seconds).select(
        "run_id", F.col("prev_ts").alias("stall_start"), F.col("ts").alias("stall_end"), seconds.alias("seconds")
    )


def worker_stalls(events: DataFrame, gap_seconds: float = 60.0, block_seconds: int = 3600) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive distinct event
    times of one worker of a run, with ``run_stalled``.

    ``run_stalled`` is true when no other worker of the run completed a
    batch during the gap either, so the whole load stood still (the
    database, or the source, was stuck); false means only this worker's
    connection was. A worker gap contains no run event exactly when its two
    ends are consecutive event times of the run, so this is an equi-join
    with the run's own gaps rather than a range join. Events without a
    worker form their own group.
    """
    unique = dedupe_events(events)
    times = unique.select("run_id", "worker", "ts").distinct()
    block = time_block(F.col("ts"), block_seconds)
    per_worker = previous_value(times, ["run_id", "worker"], ["ts"], "ts", "prev_ts", block)
    seconds = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)
    gaps = per_worker.where(seconds > gap_seconds).select(
        "run_id", "worker", F.col("prev_ts").alias("stall_start"), F.col("ts").alias("stall_end"), seconds.alias("seconds")
    )
    run_times = unique.select("run_id", "ts").distinct()
    run_gaps = (
        previous_value(run_times, ["run_id"], ["ts"], "ts", "prev_ts", block)
        .where(seconds > gap_seconds)
        .select("run_id", F.col("prev_ts").alias("stall_start"), F.col("ts").alias("stall_end"), F.lit(True).alias("_run"))
    )
    return gaps.join(run_gaps, ["run_id", "stall_start", "stall_end"], "left").select(
        "run_id", "worker", "stall_start", "stall_end", "seconds", F.coalesce(F.col("_run"), F.lit(False)).alias("run_stalled")
    )


def late_events(events: DataFrame, lateness_seconds: float = 600.0, block_seconds: int = 3600) -> DataFrame:
    """Events whose ``ts`` is older than the watermark at their arrival.

    The watermark is the greatest ``ts`` among events that arrived strictly
    earlier, minus ``lateness_seconds``. Each event counts once.
    """
    marked = max_before(dedupe_events(events), F.unix_micros("arrived_at"), "ts", "max_seen_ts", block_seconds)
    limit = F.unix_micros("max_seen_ts") - F.lit(int(lateness_seconds * 1_000_000))
    return marked.where(F.unix_micros("ts") < limit)


def late_event_report(events: DataFrame, lateness_seconds: float = 600.0) -> DataFrame:
    """Per run with late events: count, pages and the longest delay."""
    delay = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        late_events(events, lateness_seconds)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("late_events"),
            F.sum(F.coalesce(F.col("pages"), F.lit(0))).cast("bigint").alias("late_pages"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def event_pages(events: DataFrame) -> DataFrame:
    """Pages per run, each event counted once."""
    return counted_events(events).groupBy("run_id").agg(F.sum("pages").alias("event_pages"))
