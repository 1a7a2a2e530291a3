"""Operators on load-log samples: one row per ``(run_id, ts)``.

The log does not record when a run started, so :func:`recover_run_start`
derives it from the first sample with a positive cumulative rate. Interval
figures are recomputed from ``total_pages``, because the loader logs
``cycle_pages`` and ``pages_ps`` too low. Per-run series use the block-split
helpers of :mod:`wikiload.operators.ordered`, so a long run is not sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiload.operators.ordered import previous_value, time_block
from wikiload.sources.loadlog import parse_lines

QUEUE_LIMIT = 10_000
BLOCK_SECONDS = 3600


def good_samples(parsed: DataFrame) -> DataFrame:
    """One sample per ``(run_id, ts)`` among good lines; copies count once."""
    return (
        parsed.where(F.col("ok"))
        .select("run_id", "ts", "pages_ps", "tot_ps", "total_pages", "cycle_pages", "queue_length")
        .dropDuplicates(["run_id", "ts"])
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Lines that failed to parse, with their path and line number."""
    return parsed.where(~F.col("ok")).select("path", "run_id", "line_no", "line")


def import_samples(lines: DataFrame) -> DataFrame:
    """Raw log lines (``path``, ``line_no``, ``line``) to the sample table."""
    return good_samples(parse_lines(lines))


def recover_run_start(samples: DataFrame) -> DataFrame:
    """Per run, ``start_ts`` = ts - total_pages / tot_ps seconds of the
    earliest sample with ``tot_ps > 0``, rounded to the millisecond; null
    when no sample qualifies."""
    # min_by skips rows whose ordering value is null, so only samples with a
    # positive rate take part.
    first = samples.groupBy("run_id").agg(
        F.min_by(F.struct("ts", "total_pages", "tot_ps"), F.when(F.col("tot_ps") > 0, F.col("ts"))).alias("s")
    )
    start_ms = F.round(F.unix_millis("s.ts") - F.col("s.total_pages") * F.lit(1000.0) / F.col("s.tot_ps")).cast("bigint")
    return first.select("run_id", F.when(F.col("s.tot_ps") > 0, F.timestamp_millis(start_ms)).alias("start_ts"))


def with_start(samples: DataFrame) -> DataFrame:
    """Samples with their run's recovered ``start_ts``."""
    return samples.join(recover_run_start(samples), "run_id", "left")


def _with_previous(samples: DataFrame) -> DataFrame:
    """Add ``prev_total`` and ``prev_ts`` (previous sample by ts, total)."""
    block = time_block(F.col("ts"), BLOCK_SECONDS)
    packed = samples.withColumn("_prev_src", F.struct(F.col("ts").alias("ts"), F.col("total_pages").alias("total")))
    out = previous_value(packed, ["run_id"], ["ts", "total_pages"], "_prev_src", "_prev", block)
    return out.withColumn("prev_total", F.col("_prev.total")).withColumn("prev_ts", F.col("_prev.ts")).drop("_prev", "_prev_src")


def progress_curve(samples: DataFrame) -> DataFrame:
    """``total_pages`` per sample and ``delta_pages`` since the previous
    sample of the run (the first from 0), ordered by run and time."""
    prev = _with_previous(samples)
    return prev.select(
        "run_id", "ts", "total_pages", (F.col("total_pages") - F.coalesce(F.col("prev_total"), F.lit(0))).alias("delta_pages")
    ).orderBy("run_id", "ts")


def interval_rate(samples: DataFrame) -> DataFrame:
    """Recomputed ``cycle_pages``, ``elapsed_ms`` and ``pages_ps`` per sample.

    The first sample of a run is measured from 0 pages at ``start_ts``.
    """
    prev = _with_previous(with_start(samples))
    since = F.coalesce(F.col("prev_ts"), F.col("start_ts"))
    elapsed = (F.unix_millis("ts") - F.unix_millis(since)).cast("bigint")
    cycle = F.col("total_pages") - F.coalesce(F.col("prev_total"), F.lit(0))
    return prev.select(
        "run_id",
        "ts",
        cycle.alias("cycle_pages"),
        elapsed.alias("elapsed_ms"),
        F.when(elapsed != 0, F.lit(1000.0) * cycle / elapsed).alias("pages_ps"),
        "total_pages",
        "start_ts",
        "queue_length",
    )


def cumulative_rate(samples: DataFrame) -> DataFrame:
    """``tot_ps`` = 1000 * total_pages / ms since the run's start."""
    s = with_start(samples)
    ms = F.unix_millis("ts") - F.unix_millis("start_ts")
    return s.select("run_id", "ts", "total_pages", F.when(ms != 0, F.lit(1000.0) * F.col("total_pages") / ms).alias("tot_ps"))


def analyse(samples: DataFrame) -> DataFrame:
    """Per sample: total, delta, recomputed interval and cumulative rates."""
    r = interval_rate(samples)
    ms = F.unix_millis("ts") - F.unix_millis("start_ts")
    return r.select(
        "run_id",
        "ts",
        "total_pages",
        F.col("cycle_pages").alias("delta_pages"),
        F.col("pages_ps").alias("interval_ps"),
        F.when(ms != 0, F.lit(1000.0) * F.col("total_pages") / ms).alias("cumulative_ps"),
        "queue_length",
    )


def run_summary(samples: DataFrame) -> DataFrame:
    """One row per run: start, end, pages, duration, rate, peak queue, samples."""
    per_run = samples.groupBy("run_id").agg(
        F.max("total_pages").alias("pages"),
        F.max("ts").alias("end_ts"),
        F.max("queue_length").alias("peak_queue"),
        F.count(F.lit(1)).alias("samples"),
    )
    joined = per_run.join(recover_run_start(samples), "run_id", "left")
    duration = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000.0)
    return joined.select(
        "run_id",
        "start_ts",
        "end_ts",
        "pages",
        duration.alias("duration_s"),
        F.when(duration != 0, F.col("pages") / duration).alias("rate"),
        "peak_queue",
        "samples",
    )


def queue_backpressure(samples: DataFrame, limit: int = QUEUE_LIMIT) -> DataFrame:
    """Share of a run's samples with the queue at or above ``limit``."""
    return (
        samples.where(F.col("queue_length").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(F.col("queue_length") >= limit).alias("full_samples"),
            F.max("queue_length").alias("peak_queue"),
        )
        .select("run_id", "samples", "full_samples", (F.col("full_samples") / F.col("samples")).alias("full_share"), "peak_queue")
    )


def load_eta(samples: DataFrame, target_pages: int | None = None) -> DataFrame:
    """Projected finish time for ``target_pages`` at the cumulative rate.

    Without ``target_pages``, each run's final logged total is the target.
    """
    rates = cumulative_rate(samples)
    if target_pages is None:
        finals = samples.groupBy("run_id").agg(F.max("total_pages").alias("_target"))
        rates = rates.join(finals, "run_id", "left")
        target = F.col("_target")
    else:
        target = F.lit(int(target_pages))
    remaining = F.greatest(target - F.col("total_pages"), F.lit(0)).cast("bigint")
    ahead_ms = F.round(remaining * F.lit(1000.0) / F.col("tot_ps")).cast("bigint")
    eta = (
        F.when(remaining == 0, F.col("ts"))
        .when(F.col("tot_ps") > 0, F.timestamp_millis(F.unix_millis("ts") + ahead_ms))
    )
    return rates.select("run_id", "ts", remaining.alias("remaining"), eta.alias("eta_ts"))


def rate_histogram(samples: DataFrame, width: float = 100.0) -> DataFrame:
    """Interval rates per run in buckets of ``width`` pages per second."""
    rates = interval_rate(samples).where(F.col("pages_ps").isNotNull())
    bucket = (F.floor(F.col("pages_ps") / F.lit(width)) * F.lit(width)).cast("double")
    per_bucket = rates.groupBy("run_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("samples"))
    totals = rates.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_bucket.join(totals, "run_id").select("run_id", "bucket", "samples", (F.col("samples") / F.col("_n")).alias("share"))


def rate_percentiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of interval rates per run.

    ``percentile_approx`` keeps a bounded sketch per run and merges partial
    sketches, so no run's samples are gathered in one place.
    """
    rates = interval_rate(samples).where(F.col("pages_ps").isNotNull())
    q = F.percentile_approx("pages_ps", [0.5, 0.9, 0.99], accuracy)
    return rates.groupBy("run_id").agg(q.alias("q")).select(
        "run_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def steady_rate_fit(samples: DataFrame) -> DataFrame:
    """Least-squares line of ``total_pages`` on seconds since the run's first
    sample: slope (pages per second), intercept, r2, samples.

    All terms are aggregates of one pass, so the fit is a single partial
    aggregation per run. The slope does not depend on the time origin; the
    intercept is moved to the first sample.
    """
    t = F.unix_micros("ts") / F.lit(1_000_000.0)
    y = F.col("total_pages").cast("double")
    stats = samples.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.countDistinct("ts").alias("_distinct"),
        F.covar_pop(t, y).alias("_cov"),
        F.var_pop(t).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(t).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min(t).alias("_t0"),
    )
    slope = F.col("_cov") / F.col("_vx")
    intercept = F.col("_my") - slope * (F.col("_mx") - F.col("_t0"))
    r2 = F.when(F.col("_vy") > 0, F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy")))
    return stats.where(F.col("_distinct") >= 2).select("run_id", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"), "samples")


def logged_pages(samples: DataFrame) -> DataFrame:
    """The greatest logged total per run."""
    return samples.groupBy("run_id").agg(F.max("total_pages").alias("logged_pages"))
