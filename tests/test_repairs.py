"""Restarts, replacements and odd values that once lost or repeated rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wikiload.functions import convert as cv
from wikiload.functions import zwi_codec
from wikiload.plans import analyse, convert, models

LINE = "[{}Z] {{\"pages_ps\":1.0,\"tot_ps\":2.0,\"total_pages\":{},\"cycle_pages\":1}}"


def test_stage_jobs_run_twice_into_one_folder(spark, data_dir, scratch):
    for job in (convert.convert_dump_to_stage, convert.zwi_to_stage):
        first = job(spark, str(data_dir / "sf0.001"), str(scratch / job.__name__)).count()
        assert job(spark, str(data_dir / "sf0.001"), str(scratch / job.__name__)).count() == first > 0


def test_values_that_end_in_a_newline_fail(spark):
    row = spark.createDataFrame([("12\n", "2024-01-01T00:00:00Z\n")], "a string, b string")
    assert tuple(row.select(cv.to_long(F.col("a"))[1], cv.to_timestamp_utc(F.col("b"))[1]).first()) == (True, True)


def test_records_after_the_end_mark_are_reported():
    record = (1, "T", 1, None, 0, "s", "t", False)
    block = zwi_codec.encode_block([record]) + zwi_codec.encode_block([record])[1:]
    stream = zwi_codec.zlib.compress(block)
    assert zwi_codec.decode(zwi_codec.MAGIC + len(stream).to_bytes(4, "little") + stream).status != "ok"


def test_equal_rates_are_no_reason_to_flag_the_others(spark):
    ts = dt.datetime(2024, 1, 1)
    rates = spark.createDataFrame([("r", ts, 10.0)] * 6 + [("r", ts, 10.5)] * 5, "run_id string, ts timestamp, pages_ps double")
    runs = spark.createDataFrame([("r", "c")], "run_id string, db_config string")
    assert models.rate_anomalies(rates, runs).where("anomalous").count() == 0


def test_every_run_has_a_warmup_row(spark):
    minute = lambda i: dt.datetime(2024, 1, 1, 0, i)
    series = [("short", minute(0), 5.0)] + [("long", minute(i), float(min(i, 5))) for i in range(12)]
    rows = {r["run_id"]: r for r in models.warmup_end(spark.createDataFrame(series, "run_id string, ts timestamp, rate double")).collect()}
    assert rows["long"]["warmup_end_ts"] is not None and rows["short"]["warmup_end_ts"] is None
