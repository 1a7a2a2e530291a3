"""Value conversion rules, on made-up raw pages."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wikiload.functions.convert import to_bool, to_long, to_timestamp_utc
from wikiload.operators import pages
from wikiload.plans import convert


def _convert(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    value, failed = fn(F.col("v"))
    return [(r[0], r[1]) for r in df.select(value, failed).collect()]


@pytest.mark.parametrize(
    "text,expected",
    [(None, (None, False)), ("12", (12, False)), (" 12 ", (12, False)), ("010", (10, False)), ("-3", (-3, False)),
     ("", (None, True)), ("1.5", (None, True)), ("abc", (None, True)), ("0x1A", (None, True)), ("1_000", (None, True)),
     ("99999999999999999999", (None, True))],
)
def test_integers(spark, text, expected):
    assert _convert(spark, to_long, [text]) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [("TRUE", (True, False)), ("yes", (True, False)), ("False", (False, False)), ("no", (False, False)),
     ("t", (None, True)), ("1", (None, True)), (" no ", (None, True)), (None, (None, False))],
)
def test_booleans(spark, text, expected):
    assert _convert(spark, to_bool, [text]) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [("2022-08-01T02:00:00+02:00", (dt.datetime(2022, 8, 1), False)),
     ("2022-08-01T00:00:01.900Z", (dt.datetime(2022, 8, 1, 0, 0, 1, 900000), False)),
     ("2022-08-01T00:00:00", (dt.datetime(2022, 8, 1), False)),
     ("Aug 1 2022", (None, True)), ("2022-08-01", (None, True)), (None, (None, False))],
)
def test_timestamps(spark, text, expected):
    assert _convert(spark, to_timestamp_utc, [text]) == [expected]


def _raw(spark, rows):
    schema = (
        "title string, id string, is_redirect string, redirect struct<_title:string>, "
        "revision array<struct<id:string,parentid:string,timestamp:string,sha1:string,text:string>>, _corrupt_record string"
    )
    return spark.createDataFrame(rows, schema)


def test_error_list_and_flatten(spark):
    def rev(i, p, t):
        return (i, p, t, "s", "x")

    raw = _raw(
        spark,
        [
            ("ok", "1", None, None, [rev("10", None, "2022-08-01T00:00:00Z")], None),
            ("bad id", "0x1A", "maybe", None, [rev("abc", "2", "Aug 1 2022")], None),
            ("no revs", "3", None, None, None, None),
            ("ok", "1", None, None, [rev("10", None, "2022-08-01T00:00:00Z")], None),
            (None, None, None, None, None, "<page>broken"),
        ],
    )
    typed = {r["title"]: r for r in pages.coerce(raw).collect()}
    assert typed["bad id"]["errors"] == ["id", "is_redirect", "revision.id", "revision.timestamp"]
    assert typed["no revs"]["revisions"] == [] and typed["no revs"]["errors"] == []
    errors = pages.coercion_errors(raw).collect()
    assert sorted((r["field"], r["revision_index"], r["value"]) for r in errors) == [
        ("id", None, "0x1A"), ("is_redirect", None, "maybe"), ("revision.id", 1, "abc"), ("revision.timestamp", 1, "Aug 1 2022")
    ]
    flat = pages.flat_pages(raw).collect()
    assert [r["page_id"] for r in flat] == [1, 1]
    counts = pages.page_counts(raw).first().asDict()
    assert counts == {"seen": 4, "kept": 3, "no_revision": 1, "multiple_revisions": 0, "corrupt": 1}


def test_stage_size_forecast_measures_written_files(spark, data_dir, scratch):
    tables = str(data_dir / "odd")
    got = {r["format"]: r for r in convert.stage_size_forecast(spark, tables, str(scratch / "forecast")).collect()}
    flat = convert.dump_flat_pages(spark, tables).collect()

    def on_disk(folder, suffix):
        sizes = [os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(suffix)]
        return len(sizes), sum(sizes)

    assert (got["parquet"]["files"], got["parquet"]["bytes"]) == on_disk(scratch / "forecast" / "stage", ".parquet")
    assert (got["zwi"]["files"], got["zwi"]["bytes"]) == on_disk(scratch / "forecast" / "zwi", ".zwi")
    assert got["parquet"]["pages"] == got["text"]["pages"] == len(flat)
    encodable = [r for r in flat if r["page_id"] is not None and r["revision_id"] is not None and r["ts"] is not None]
    assert got["zwi"]["pages"] == len(encodable)
    text = sum(len((r["revision_text"] or "").encode()) + len((r["title"] or "").encode()) for r in flat)
    assert got["text"]["bytes"] == text
    assert got["text"]["bytes_per_million_pages"] == text * 1_000_000 / len(flat)
