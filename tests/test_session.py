"""Materialised steps leave nothing behind but their copy."""

from __future__ import annotations

import time

import pyarrow.parquet as pq

from wikiload.session import write_and_read


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in files.split("\n") if "shuffle_" in name and name.endswith(".data")}


def test_a_written_step_keeps_no_shuffle_files(spark, scratch):
    earlier = _shuffle_files(spark)
    counted = spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count()
    step = write_and_read(counted, str(scratch / "step"))
    deadline = time.time() + 10  # they are removed in the background
    while (left := _shuffle_files(spark) - earlier) and time.time() < deadline:
        time.sleep(0.1)
    assert not left
    assert sorted(tuple(r) for r in step.collect()) == [(k, 100) for k in range(10)] == sorted(tuple(r) for r in counted.collect())


def test_a_written_step_is_packed_tightly(spark, scratch):
    write_and_read(spark.range(10), str(scratch / "step"))
    files = [pq.ParquetFile(f).metadata for f in (scratch / "step").glob("*.parquet")]
    assert {m.row_group(0).column(0).compression for m in files if m.num_rows} == {"ZSTD"}
