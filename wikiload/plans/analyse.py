"""Analyse jobs: load telemetry from completion events and load logs.

Each job takes a Spark session and the folder holding the input tables
(``load_events``, ``load_runs``, ``load_logs`` as Parquet) and returns a
DataFrame. Jobs that write files (sample tables, log files) put them in a
fresh folder under the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiload.operators import curves, ranking
from wikiload.operators import events as ev
from wikiload.operators import samples as sm
from wikiload.operators.ordered import previous_value, time_block
from wikiload.session import cut_lineage, read_table, run_dir
from wikiload.sources import loadlog


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_events")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed samples, materialised once: the analyses read them in several
    branches (per-run starts, previous samples, totals), and parsing the
    text lines is the costly step."""
    return cut_lineage(sm.import_samples(read_table(spark, tables_dir, "load_logs")))


# --- completion events -------------------------------------------------------


def dedupe_completion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every completion event once, redelivered copies removed."""
    return ev.dedupe_events(_events(spark, tables_dir))


def progress_samples(spark: SparkSession, tables_dir: str, interval: str = "500 milliseconds") -> DataFrame:
    """Cumulative pages per run in fixed buckets stamped with their end."""
    return ev.progress_samples(_events(spark, tables_dir), interval).select("run_id", "ts", "pages", "total_pages")


def aligned_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs on a common elapsed-seconds axis."""
    return ev.aligned_progress(_events(spark, tables_dir))


def compare_configurations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database configurations by the overall rate of their runs."""
    return ev.compare_configurations(_events(spark, tables_dir), _runs(spark, tables_dir))


def configuration_speedup(spark: SparkSession, tables_dir: str, baseline: str = "pg16-default") -> DataFrame:
    """Speed-up of each database configuration over the baseline, and whether it exceeds the noise between runs."""
    return ev.configuration_speedup(read_table(spark, tables_dir, "bench_runs"), baseline)


def worker_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall rate against the number of workers."""
    return ev.worker_scaling(_events(spark, tables_dir), _runs(spark, tables_dir))


def worker_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per worker of each run and its share."""
    return ev.worker_balance(_events(spark, tables_dir))


def fastest_runs_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k runs with the highest overall load rate."""
    return ev.fastest_runs(_events(spark, tables_dir), _runs(spark, tables_dir), k)


def load_stalls(spark: SparkSession, tables_dir: str, gap_seconds: float = 60.0) -> DataFrame:
    """Intervals in which a run completed no batch for over ``gap_seconds``."""
    return ev.load_stalls(_events(spark, tables_dir), gap_seconds)


def load_gaps_by_worker(spark: SparkSession, tables_dir: str, gap_seconds: float = 60.0) -> DataFrame:
    """Intervals in which one worker of a run completed no batch for over
    ``gap_seconds``, and whether the whole run stood still meanwhile."""
    return ev.worker_stalls(_events(spark, tables_dir), gap_seconds)


def late_event_report(spark: SparkSession, tables_dir: str, lateness_seconds: float = 600.0) -> DataFrame:
    """Events that arrived after the watermark had passed their time."""
    return ev.late_event_report(_events(spark, tables_dir), lateness_seconds)


def log_event_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged final totals against pages counted from completion events."""
    logged = sm.logged_pages(_samples(spark, tables_dir))
    counted = ev.event_pages(_events(spark, tables_dir))
    both = logged.join(counted, "run_id", "full_outer")
    return both.select("run_id", "logged_pages", "event_pages", (F.col("event_pages") - F.col("logged_pages")).alias("diff"))


def events_to_load_log(spark: SparkSession, tables_dir: str, interval: str = "500 milliseconds", out_dir: str | None = None) -> DataFrame:
    """Completion events as a load log in the loader's line format.

    Buckets of ``interval`` per run give the samples; rates are measured
    from the previous sample (the first from the run's start). The log files
    are written, one ``run_id=<run>`` folder per run, to ``out_dir`` (a fresh
    folder under the shared folder by default); the sample rows are returned.
    """
    buckets = ev.progress_samples(_events(spark, tables_dir), interval)
    prev = previous_value(buckets, ["run_id"], ["ts"], "ts", "prev_ts", time_block(F.col("ts"), sm.BLOCK_SECONDS))
    since = F.coalesce(F.col("prev_ts"), F.col("start_ts"))
    gap_ms = F.unix_millis("ts") - F.unix_millis(since)
    run_ms = F.unix_millis("ts") - F.unix_millis("start_ts")
    rows = prev.select(
        "run_id",
        "ts",
        "total_pages",
        F.col("pages").alias("cycle_pages"),
        F.when(gap_ms != 0, F.lit(1000.0) * F.col("pages") / gap_ms).alias("pages_ps"),
        F.when(run_ms != 0, F.lit(1000.0) * F.col("total_pages") / run_ms).alias("tot_ps"),
        F.lit(None).cast("bigint").alias("queue_length"),
    )
    written = cut_lineage(rows)
    loadlog.write_load_log(written, out_dir or f"{run_dir(spark, 'events-to-load-log')}/logs")
    return loadlog.with_lines(written).select(
        "run_id", "ts", "total_pages", "cycle_pages", "pages_ps", "tot_ps", "queue_length", "line"
    )


# --- load logs ---------------------------------------------------------------


def load_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line parsed, with ``ok`` flagging malformed lines."""
    parsed = loadlog.parse_lines(read_table(spark, tables_dir, "load_logs"))
    return parsed.select("run_id", "line_no", "ts", *loadlog.METRICS, "ok")


def import_load_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All log lines to a typed sample table, quarantining bad lines.

    Bad lines go to ``<out>/quarantine`` with path and line number; the
    samples are written partitioned by run to ``<out>/samples`` and read
    back from there.
    """
    out = out_dir or run_dir(spark, "import-load-logs")
    parsed = loadlog.parse_lines(read_table(spark, tables_dir, "load_logs"))
    sm.bad_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    sm.good_samples(parsed).write.mode("errorifexists").partitionBy("run_id").parquet(f"{out}/samples")
    written = sm.good_samples(parsed).schema  # declared, so that a run id such as 007 stays text
    samples = spark.read.schema(written).parquet(f"{out}/samples")
    return samples.select("run_id", "ts", *loadlog.METRICS)


def load_log_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Samples written back as log lines, one folder per run."""
    samples = _samples(spark, tables_dir)
    loadlog.write_load_log(samples, out_dir or f"{run_dir(spark, 'load-log-write')}/logs")
    return loadlog.with_lines(samples).select("run_id", "ts", "line")


def progress_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered total pages per run with the pages added per sample."""
    return sm.progress_curve(_samples(spark, tables_dir))


def interval_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed pages and rate since the previous sample."""
    return sm.interval_rate(_samples(spark, tables_dir)).select("run_id", "ts", "cycle_pages", "elapsed_ms", "pages_ps")


def cumulative_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per second since the run's start at each sample."""
    return sm.cumulative_rate(_samples(spark, tables_dir))


def recover_run_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's unlogged start time."""
    return sm.recover_run_start(_samples(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run: pages, duration, rate, peak queue."""
    return sm.run_summary(_samples(spark, tables_dir))


def analyse_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole analyse job: lines to a per-sample progress table.

    Bad lines are quarantined (written beside the result) and left out.
    """
    out = run_dir(spark, "analyse-load-log")
    parsed = loadlog.parse_lines(read_table(spark, tables_dir, "load_logs"))
    sm.bad_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return sm.analyse(cut_lineage(sm.good_samples(parsed)))


def queue_backpressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of samples with the insert queue at the producer's limit."""
    return sm.queue_backpressure(_samples(spark, tables_dir))


def load_eta(spark: SparkSession, tables_dir: str, target_pages: int | None = None) -> DataFrame:
    """Projected finish time per sample at the cumulative rate."""
    return sm.load_eta(_samples(spark, tables_dir), target_pages)


def rate_histogram(spark: SparkSession, tables_dir: str, width: float = 100.0) -> DataFrame:
    """Interval rates per run in fixed-width buckets."""
    return sm.rate_histogram(_samples(spark, tables_dir), width)


def rate_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of interval rates per run."""
    return sm.rate_percentiles(_samples(spark, tables_dir))


def steady_rate_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares steady-state rate per run."""
    return sm.steady_rate_fit(_samples(spark, tables_dir))


def plot_load_curves(spark: SparkSession, tables_dir: str, width: int = 1000) -> DataFrame:
    """Progress and rate curves of every run, reduced to a plot of ``width`` pixels with the same outline."""
    rates = sm.interval_rate(_samples(spark, tables_dir))
    values = F.array(*(F.struct(F.lit(c).alias("curve"), F.col(c).cast("double").alias("value")) for c in ("total_pages", "pages_ps")))
    return curves.plotted_points(rates.select("run_id", "ts", F.explode(values).alias("v")).select("run_id", "ts", "v.*"), width)


def load_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phases of steady speed of every load: when it slowed down, stood still or recovered."""
    return curves.load_phases(_events(spark, tables_dir))


def rank_configurations(spark: SparkSession, tables_dir: str, baseline: str = "pg16-default") -> DataFrame:
    """Database configurations by speed over all numbers of workers, with the confidence of each speed-up."""
    return ranking.rank_configurations(read_table(spark, tables_dir, "bench_runs"), baseline)
