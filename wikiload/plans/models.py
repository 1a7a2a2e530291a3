"""Models of load throughput: prediction, anomaly flags and warm-up.

* :func:`throughput_model` fits overall run rate against worker count and
  database configuration with MLlib's distributed linear regression.
* :func:`rate_anomaly_model` learns, per configuration, the median and the
  median absolute deviation of interval rates (bounded quantile sketches)
  and flags intervals far from the median.
* :func:`warmup_detection` finds, per run, the first minute whose trailing
  rate reaches a share of the run's steady rate, from events and from logs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiload.operators import events as ev
from wikiload.operators import samples as sm
from wikiload.session import read_table


def run_features(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with a rate: run id, configuration, workers and rate."""
    rates = ev.run_rates(events).where(F.col("rate").isNotNull())
    cfg = runs.select(
        "run_id",
        F.coalesce(F.lower(F.trim(F.col("db_config"))), F.lit("unknown")).alias("db_config"),
        F.coalesce(F.col("workers"), F.lit(ev.DEFAULT_WORKERS)).cast("double").alias("workers"),
    )
    return rates.join(cfg, "run_id", "left").select(
        "run_id",
        F.coalesce("db_config", F.lit("unknown")).alias("db_config"),
        F.coalesce("workers", F.lit(float(ev.DEFAULT_WORKERS))).alias("workers"),
        "rate",
    )


def fit_throughput(features: DataFrame, reg: float = 1e-6):
    """Linear model of rate on workers and a one-hot configuration."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="db_config", outputCol="_cfg_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cfg_idx"], outputCols=["_cfg_vec"], handleInvalid="keep", dropLast=False),
            VectorAssembler(inputCols=["workers", "_cfg_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="rate", predictionCol="predicted_rate", regParam=reg, solver="normal"),
        ]
    )
    return pipeline.fit(features)


def throughput_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's overall rate beside the rate the model predicts for its
    workers and configuration."""
    features = run_features(read_table(spark, tables_dir, "load_events"), read_table(spark, tables_dir, "load_runs"))
    model = fit_throughput(features)
    return model.transform(features).select(
        "run_id", "db_config", F.col("workers").cast("int").alias("workers"), "rate", "predicted_rate"
    )


def rate_anomalies(rates: DataFrame, runs: DataFrame, threshold: float = 5.0, accuracy: int = 10_000) -> DataFrame:
    """Interval rates flagged against their configuration's normal pattern.

    ``rates`` has run_id, ts and pages_ps. Per configuration the median and
    the median absolute deviation (MAD) are learned; ``score`` is the
    distance from the median in MADs, and ``anomalous`` is true above
    ``threshold``. Where over half the rates are equal the MAD is 0 and the
    mean deviation takes its place.
    """
    cfg = runs.select("run_id", F.coalesce(F.lower(F.trim(F.col("db_config"))), F.lit("unknown")).alias("db_config"))
    tagged = rates.where(F.col("pages_ps").isNotNull()).join(cfg, "run_id", "left").withColumn(
        "db_config", F.coalesce("db_config", F.lit("unknown"))
    )
    medians = tagged.groupBy("db_config").agg(F.percentile_approx("pages_ps", 0.5, accuracy).alias("median_ps"))
    with_median = tagged.join(medians, "db_config")
    deviation = F.abs(F.col("pages_ps") - F.col("median_ps"))
    mads = with_median.groupBy("db_config").agg(
        F.percentile_approx(deviation, 0.5, accuracy).alias("mad_ps"), F.avg(deviation).alias("mean_deviation")
    )
    scored = with_median.join(mads, "db_config")
    score = F.abs(F.col("pages_ps") - F.col("median_ps")) / F.greatest(F.when(F.col("mad_ps") > 0, F.col("mad_ps")).otherwise(F.col("mean_deviation")), F.lit(1e-9))
    return scored.select(
        "run_id", "ts", "db_config", "pages_ps", "median_ps", "mad_ps", score.alias("score"), (score > threshold).alias("anomalous")
    )


def rate_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged intervals flagged when their recomputed rate is far from the
    configuration's normal rate."""
    samples = sm.import_samples(read_table(spark, tables_dir, "load_logs"))
    rates = sm.interval_rate(samples).select("run_id", "ts", "pages_ps")
    return rate_anomalies(rates, read_table(spark, tables_dir, "load_runs"))


def warmup_end(series: DataFrame, window_points: int = 5, share: float = 0.9) -> DataFrame:
    """First point per run whose trailing mean rate reaches ``share`` of the
    run's steady rate (the median rate of the run's second half).

    ``series`` has run_id, ts and rate, one row per run and minute (see
    :func:`minute_rates`), so a per-run window stays small. A run that never
    gets there, or has one minute only, has a null end.
    """
    w = Window.partitionBy("run_id").orderBy("ts")
    trailing = F.avg("rate").over(w.rowsBetween(-(window_points - 1), 0))
    ranked = series.withColumn("_trail", trailing).withColumn("_pos", F.percent_rank().over(w))
    steady = ranked.where(F.col("_pos") >= 0.5).groupBy("run_id").agg(F.percentile_approx("rate", 0.5).alias("steady_rate"))
    start = series.groupBy("run_id").agg(F.min("ts").alias("first_ts"))
    joined = ranked.join(steady, "run_id")
    reached = joined.where(F.col("_trail") >= F.col("steady_rate") * F.lit(share))
    first = reached.groupBy("run_id").agg(F.min("ts").alias("warmup_end_ts"))
    return start.join(steady, "run_id", "left").join(first, "run_id", "left").select(
        "run_id",
        "warmup_end_ts",
        ((F.unix_micros("warmup_end_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)).alias("warmup_s"),
        "steady_rate",
    )


def minute_rates(intervals: DataFrame, seconds: int = 60) -> DataFrame:
    """Per run and epoch-aligned bucket of ``seconds``: the bucket end as
    ``ts`` and the pages finished in it per second as ``rate``. ``intervals``
    has run_id, ts and the pages finished up to ``ts`` since the previous
    row, ``pages``. Empty buckets give no row."""
    return (
        intervals.groupBy("run_id", F.window("ts", f"{seconds} seconds").alias("w"))
        .agg(F.sum("pages").alias("pages"))
        .select("run_id", F.col("w.end").alias("ts"), (F.col("pages") / F.lit(float(seconds))).alias("rate"))
    )


def warmup_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warm-up end per run, from completion events and from the load log
    (interval pages recomputed from logged totals), each as per-minute
    rates, with the source named. Bucketing first keeps every run's series
    at one row per minute however many events or samples it holds."""
    events = ev.counted_events(read_table(spark, tables_dir, "load_events")).select("run_id", "ts", "pages")
    from_events = warmup_end(minute_rates(events))
    samples = sm.import_samples(read_table(spark, tables_dir, "load_logs"))
    deltas = sm.interval_rate(samples).select("run_id", "ts", F.col("cycle_pages").alias("pages"))
    from_logs = warmup_end(minute_rates(deltas))
    return from_events.withColumn("source", F.lit("load_events")).unionByName(from_logs.withColumn("source", F.lit("load_logs")))
