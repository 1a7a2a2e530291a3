"""Load-log lines: ``[ISO time with ms] {json}``, one file per run.

A log file lives in a ``run_id=<run>`` folder; the run id comes from that
folder. Parsing and formatting are built-in expressions (``regexp_extract``,
``from_json``, ``to_json``, ``date_format``), so they run inside generated
code with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiload.functions.convert import unescaped, utc_wall_clock

# The JSON payload of one sample, in logged key order.
PAYLOAD = T.StructType(
    [
        T.StructField("pages_ps", T.DoubleType()),
        T.StructField("tot_ps", T.DoubleType()),
        T.StructField("total_pages", T.LongType()),
        T.StructField("cycle_pages", T.LongType()),
        T.StructField("queue_length", T.LongType()),
    ]
)
# Any JSON number fits, so 12.0 counts as a number of pages too.
_NUMBERS = T.StructType([T.StructField(f.name, f.dataType if f.dataType == T.DoubleType() else T.DecimalType(38, 6)) for f in PAYLOAD.fields])
REQUIRED = ("pages_ps", "tot_ps", "total_pages", "cycle_pages")
METRICS = [f.name for f in PAYLOAD.fields]

# The decimal type also reads numbers in quotes, which are text.
_QUOTED = rf'"({"|".join(REQUIRED)})"\s*:\s*"'

_LINE = r"^\[(.+)\] (.+)$"
_ZONED_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def run_id_of(path: Column) -> Column:
    """The value after ``run_id=`` in a path's folder, else null."""
    rid = F.regexp_extract(path, r"run_id=([^/]+)/", 1)
    return F.when(rid != "", unescaped(rid))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines, flagging bad ones.

    Input has ``path``, ``line_no`` and ``line``. Output: ``path``,
    ``run_id``, ``line_no``, ``line``, ``ts`` and the five metrics, and
    ``ok``. A line that does not split as ``[x] y``, whose ``x`` is not an
    ISO-8601 time with a zone, or whose ``y`` is not a JSON object with the
    four required numeric fields, is not ok and has null values.
    """
    line = F.col("line")
    stamp = F.regexp_extract(line, _LINE, 1)
    body = F.regexp_extract(line, _LINE, 2)
    ts = F.when(stamp.rlike(_ZONED_ISO), stamp.try_cast("timestamp"))
    # As the only element of an array, an object with text after it doesn't parse.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(_NUMBERS), {"allowNonNumericNumbers": "false"})
    plain = F.trim(body).startswith("{") & ~body.rlike(_QUOTED)
    # The parse sits inside a generator, so that no later check or filter on a field repeats it.
    once = F.inline(F.array(F.struct(ts.alias("_ts"), listed.alias("_listed"), plain.alias("_plain"))))

    def number(field: T.StructField) -> Column:
        value = F.get("_listed", F.lit(0))[field.name]
        whole = value if field.dataType == T.DoubleType() else F.when(value % 1 == 0, value)
        return whole.cast(field.dataType).alias(field.name)

    payload = F.when(F.col("_plain") & (F.size("_listed") == 1), F.struct(*map(number, PAYLOAD.fields)))
    parsed = lines.select("path", run_id_of(F.col("path")).alias("run_id"), "line_no", "line", once)
    parsed = parsed.select("path", "run_id", "line_no", "line", "_ts", payload.alias("_p"))
    ok = F.col("_ts").isNotNull() & F.col("_p").isNotNull()
    for name in REQUIRED:
        ok = ok & F.col(f"_p.{name}").isNotNull()
    ok = ok & F.col("run_id").isNotNull()
    return parsed.select(
        "path",
        "run_id",
        "line_no",
        "line",
        F.when(ok, F.col("_ts")).alias("ts"),
        *[F.when(ok, F.col(f"_p.{m}")).alias(m) for m in METRICS],
        ok.alias("ok"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log files as ``path``, ``line_no`` (1-based) and ``line``.

    Files are read with the splittable line reader, so a long run's log is
    spread over many tasks. Exact line numbers come from a per-split line
    count: each split's count is summed over the earlier splits of its file
    (one row per split), and a line's number is that offset plus its
    position in the split. Rows of a task keep reading order, so the
    position is the distance from the split's first row id.
    """
    rows = spark.read.text(path).select(
        unescaped(F.col("_metadata.file_path")).alias("path"),  # a URI
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return rows.join(offsets, ["path", "_split"]).select(
        "path", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    """Parsed lines of the log files at ``path`` (see :func:`parse_lines`)."""
    return parse_lines(read_lines(spark, path))


def format_line(samples: DataFrame) -> Column:
    """The log line of a sample: ``[yyyy-MM-ddTHH:mm:ss.SSSZ] {json}``.

    Time is rendered in UTC whatever the session zone; a null
    ``queue_length`` is omitted from the JSON object.
    """
    stamp = F.date_format(utc_wall_clock(F.col("ts")), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    payload = F.to_json(F.struct(*[F.col(m).cast(PAYLOAD[m].dataType).alias(m) for m in METRICS]))
    return F.concat(F.lit("["), stamp, F.lit("Z] "), payload)


def with_lines(samples: DataFrame) -> DataFrame:
    """Samples plus their formatted ``line``."""
    return samples.withColumn("line", format_line(samples))


def write_load_log(samples: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write one ``run_id=<run>`` folder per run with its lines in time order.

    Each run's lines are written by one task, sorted by ``ts``, so a run's
    log is one file, as the loader writes it.
    """
    (
        with_lines(samples)
        .repartition("run_id")
        .sortWithinPartitions("run_id", "ts")
        .select("run_id", "line")
        .write.mode(mode)
        .partitionBy("run_id")
        .text(folder)
    )
