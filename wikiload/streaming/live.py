"""Live views of a running load with Structured Streaming.

Sources are folders that files land in (Parquet event batches, log lines,
dump files, block files). Every query keeps its state and its progress in a
checkpoint folder, so a restarted query resumes where it stopped, and every
sink is idempotent per micro-batch: file sinks commit through the
checkpoint, and ``foreachBatch`` sinks write one folder per batch id and
skip a batch whose folder is already complete.

Windowed and running aggregates run in ``update`` mode with a watermark, so
state for closed windows is dropped; the sink keeps every update, and
:func:`latest` reads the newest row per key.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wikiload.schemas import COMPLETION_EVENT


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


#: Landed files of so many bytes make a micro-batch, if no number of files is given.
BATCH_BYTES = 256 << 20


def batch_limit(files_per_trigger: int | None) -> dict[str, int]:
    """Reader option for how many landed files a micro-batch takes, oldest first.

    Every batch has a fixed cost, so with None many small files share one
    (:data:`BATCH_BYTES`).
    """
    return {"maxBytesPerTrigger": BATCH_BYTES} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}


def event_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Completion events landing as Parquet files in ``folder`` (see :func:`batch_limit`)."""
    return spark.readStream.schema(COMPLETION_EVENT).options(**batch_limit(files_per_trigger)).parquet(folder)


def committed(spark: SparkSession, folder: str) -> bool:
    """True when some attempt under ``folder`` finished writing."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def write_batch_once(df: DataFrame, out_dir: str, batch_id: int) -> bool:
    """Write one micro-batch's rows to ``out_dir/batch=n/attempt=<id>``.

    A batch that already has a finished attempt is skipped, so a replayed
    batch never lands twice; an attempt cut off midway leaves only Spark's
    uncommitted temporary files, which readers ignore. Returns whether it
    wrote.
    """
    folder = f"{out_dir}/batch={batch_id}"
    if committed(df.sparkSession, folder):
        return False
    df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")
    return True


def batch_folder_sink(out_dir: str):
    """A ``foreachBatch`` function writing each batch once (see
    :func:`write_batch_once`)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out_dir, batch_id)

    return sink


def latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest row per key among the batches written by an update sink."""
    rows = spark.read.parquet(out_dir)
    values = [c for c in rows.columns if c not in keys and c not in ("batch", "attempt")]
    newest = F.max_by(F.struct(*values), F.col("batch"))
    return rows.groupBy(*keys).agg(newest.alias("_r")).select(*keys, "_r.*")


_STORE = "spark.sql.streaming.stateStore"
#: Settings to keep state on disk and save only what a batch changes. Spark's default
#: store is faster, but holds all state in the executors' heaps, which long streams outgrow.
STATE_STORE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available(writer, checkpoint: str, on_disk: bool = False) -> StreamingQuery:
    """Run a query over all data available now, then stop.

    Set ``on_disk`` if no watermark ever ends the query's state, which is then
    kept as :data:`STATE_STORE` says where the session has no setting of its own.
    A query that is resumed stays with the store it began with.
    """
    conf = SparkSession.active().conf
    added = {key: value for key, value in STATE_STORE.items() if on_disk and conf.get(key, None) is None}
    try:
        for key, value in added.items():
            conf.set(key, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key in added:
            conf.unset(key)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class _LateRows(StreamingQueryListener):
    """Rows that stateful operators dropped as too late, added up per run."""

    def __init__(self) -> None:
        self.dropped: dict[str, int] = defaultdict(int)
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.runId)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def run_counting_late(spark: SparkSession, writer, checkpoint: str) -> int:
    """:func:`run_available`, returning how many rows were dropped as too late.

    The count is taken from every micro-batch as it ends; a query itself keeps
    only its last progress reports.
    """
    late = _LateRows()
    spark.streams.addListener(late)
    try:
        run = str(run_available(writer, checkpoint).runId)
        if not late.ended[run].wait(timeout=60):
            raise TimeoutError("the query's last progress report did not arrive")
        return late.dropped[run]
    finally:
        spark.streams.removeListener(late)


# --- completion events ----------------------------------------------------------


def live_throughput(events: DataFrame, interval_seconds: int = 3600, lateness: str = "10 minutes") -> DataFrame:
    """Pages and pages per second per run and epoch-aligned tumbling window.

    Copies of an event are identical (same ``ts``), so deduplicating on
    ``event_id`` and ``ts`` under the watermark keeps state bounded.
    Events older than the watermark are dropped by Spark and counted in the
    query's progress (:func:`run_counting_late`).
    """
    interval = f"{interval_seconds} seconds"
    deduped = events.withWatermark("ts", lateness).dropDuplicates(["event_id", "ts"])
    return (
        deduped.groupBy("run_id", F.window("ts", interval).alias("w"))
        .agg(F.sum(F.coalesce(F.col("pages"), F.lit(0))).cast("bigint").alias("pages"))
        .select(
            "run_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "pages",
            (F.col("pages") / F.lit(float(interval_seconds))).alias("pages_ps"),
        )
    )


def dedupe_stream(events: DataFrame, horizon: str = "1 hour") -> DataFrame:
    """Each event once; state is kept for ``horizon`` of arrival time.

    An event that lands more than ``horizon`` of arrival time behind the newest
    is dropped; :func:`run_counting_late` counts these.
    """
    return events.withWatermark("arrived_at", horizon).dropDuplicatesWithinWatermark(["event_id"])


def run_totals(events: DataFrame, horizon: str = "1 hour") -> DataFrame:
    """Running pages, batches and first and last event time per run, of the
    events that :func:`dedupe_stream` lets through."""
    return (
        dedupe_stream(events, horizon)
        .groupBy("run_id")
        .agg(
            F.sum(F.coalesce(F.col("pages"), F.lit(0))).cast("bigint").alias("pages"),
            F.count(F.lit(1)).alias("batches"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


STALL_SCHEMA = "run_id string, stall_start timestamp, stall_end timestamp, seconds double"
_STALL_STATE = "last_ts timestamp"


def _stall_detector(gap_seconds: float):
    def detect(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times = pd.concat([f["ts"] for f in frames], ignore_index=True)
        times = pd.Series(times.dropna().unique()).sort_values(ignore_index=True)
        last = state.get[0] if state.exists else None
        if last is not None:
            times = times[times > pd.Timestamp(last)]
            times = pd.concat([pd.Series([pd.Timestamp(last)]), times], ignore_index=True)
        if len(times) == 0:
            return
        starts, ends = times.iloc[:-1].reset_index(drop=True), times.iloc[1:].reset_index(drop=True)
        seconds = (ends - starts).dt.total_seconds()
        hit = seconds > gap_seconds
        state.update((times.iloc[-1].to_pydatetime(),))
        if hit.any():
            yield pd.DataFrame(
                {"run_id": key[0], "stall_start": starts[hit].values, "stall_end": ends[hit].values, "seconds": seconds[hit].values}
            )

    return detect


def stall_alerts(events: DataFrame, gap_seconds: float = 60.0) -> DataFrame:
    """An alert row whenever a run's next event comes more than
    ``gap_seconds`` after its previous one, as events arrive in time order.

    The state per run is its latest event time; each micro-batch holds at
    most the batch's own events of a run.
    """
    return (
        events.select("run_id", "ts")
        .groupBy("run_id")
        .applyInPandasWithState(_stall_detector(gap_seconds), STALL_SCHEMA, _STALL_STATE, "append", GroupStateTimeout.NoTimeout)
    )


# --- loads that hang --------------------------------------------------------------


def run_progress(events: DataFrame) -> DataFrame:
    """Pages, latest time and latest completion per run, whatever order events come in.

    An event may come again at any time, so the ids of all events are kept as
    state, best on disk (:func:`run_available`). Runs are summed up in parts
    first, as one may have most events.
    """
    return (
        events.where(F.col("run_id").isNotNull())
        .dropDuplicates(["event_id"])
        .groupBy("run_id")
        .agg(
            F.sum(F.coalesce(F.col("pages"), F.lit(0))).cast("bigint").alias("pages"),
            F.max(F.greatest("start_ts", "ts")).alias("last_ts"),
            F.max("ts").alias("event_ts"),
        )
    )


def hung_loads(progress: DataFrame, gap_seconds: float = 60.0, target_pages: int | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Runs that have been silent for more than ``gap_seconds``.

    ``progress`` has the columns of :func:`run_progress`. ``now`` is the time of
    the latest event of any run by default; pass the clock's time to notice that
    all loads hang. Runs with ``target_pages`` pages have ended and are left out.
    ``alert_ts`` is when the silence became too long.
    """
    now = now or progress.agg(F.max("event_ts")).first()[0]
    alert = F.timestamp_micros((F.unix_micros("last_ts") + round(gap_seconds * 1_000_000)).cast("long"))
    hung = progress.select("run_id", "last_ts", alert.alias("alert_ts"), "pages").where(F.col("alert_ts") < F.lit(now).cast("timestamp"))
    return hung if target_pages is None else hung.where(F.col("pages") < target_pages)


def latest_progress(spark: SparkSession, out_dir: str, runs: DataFrame, before: int | None = None) -> DataFrame:
    """Progress of all runs after the newest batch (or the one before batch ``before``).

    ``runs`` (``run_id``, ``started_at``) tells of runs that may have no event yet.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/progress/batch=*/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = {int(p.getParent().getName()[len("batch=") :]): p.toString() for p in (f.getPath().getParent() for f in found)}
    done = [n for n in folders if before is None or n < before]
    if done:
        return spark.read.parquet(folders[max(done)])
    started = runs.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.max("started_at").alias("last_ts"))
    return started.select("run_id", F.lit(0).cast("bigint").alias("pages"), "last_ts", F.lit(None).cast("timestamp").alias("event_ts"))


def hung_load_sink(out_dir: str, runs: DataFrame, gap_seconds: float = 60.0, target_pages: int | None = None):
    """A ``foreachBatch`` function for :func:`run_progress` in update mode.

    Every batch writes the progress of all runs (``progress``, a row for each
    run) and what changed since the batch before (``alerts``): hung runs with
    ``raised`` true, and with false those that went on after an alert. A batch
    that is replayed after a restart writes neither again.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        old = latest_progress(spark, out_dir, runs, before=batch_id)
        both = old.alias("o").join(batch.alias("n"), "run_id", "full")
        merged = both.select(
            "run_id",
            F.coalesce("n.pages", "o.pages").alias("pages"),
            F.greatest("o.last_ts", "n.last_ts").alias("last_ts"),
            F.coalesce("n.event_ts", "o.event_ts").alias("event_ts"),
        )
        write_batch_once(merged, f"{out_dir}/progress", batch_id)
        new = latest_progress(spark, out_dir, runs, before=batch_id + 1)
        was, is_ = (hung_loads(p, gap_seconds, target_pages) for p in (old, new))
        same = ["run_id", "last_ts"]
        raised = is_.join(was.select(same), same, "left_anti").withColumn("raised", F.lit(True))
        ended = was.join(is_.select(same), same, "left_anti").withColumn("raised", F.lit(False))
        write_batch_once(raised.unionByName(ended), f"{out_dir}/alerts", batch_id)

    return sink
