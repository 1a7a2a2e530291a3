"""Loading into the keyed target: checks first, every row once, resumable."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from wikiload.sources import stage

FLAT = "page_id bigint, revision_id bigint, parent_id bigint, ts timestamp, sha1 string, is_redirect boolean, revision_text string, title string"


def _rows(spark, ids):
    ts = dt.datetime(2022, 8, 1)
    return spark.createDataFrame([(i, 10 * i if i else 1, None, ts, "s", None, f"t{i}", f"T{i}") for i in ids], FLAT)


def test_stage_replaces_without_deleting(spark, scratch):
    folder = str(scratch / "stage")
    stage.write_stage(_rows(spark, range(1, 12)), folder, rows_per_file=5)
    stage.write_stage(_rows(spark, [7]), folder, rows_per_file=5)
    assert [r["page_id"] for r in stage.read_stage(spark, folder).collect()] == [7]
    assert len(stage.versions(spark, folder)) == 2
    first = f"{folder}/{stage.versions(spark, folder)[0]}"
    assert spark.read.parquet(first).count() == 11
    files = [f for f in os.listdir(first) if f.endswith(".parquet")]
    assert len(files) >= 3
    assert all(pq.read_metadata(os.path.join(first, f)).num_rows <= 5 for f in files)


TARGET = "page_id int, revision_id int, parent_id int, ts timestamp_ntz, sha1 string, is_redirect boolean, revision_text string, title string"
