"""Load-log lines: parsing, rates recomputed from totals, and round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wikiload.operators import samples as sm
from wikiload.sources import loadlog

# A made-up three-line log; the logged cycle_pages are too low on purpose.
LOG = [
    '[2022-08-01T00:00:00.500Z] {"pages_ps":2.0,"tot_ps":200.0,"total_pages":100,"cycle_pages":1,"queue_length":900}',
    '[2022-08-01T00:00:01.000Z] {"pages_ps":4.0,"tot_ps":300.0,"total_pages":300,"cycle_pages":2,"queue_length":10001}',
    '[2022-08-01T00:00:02.000Z] {"pages_ps":0.0,"tot_ps":150.0,"total_pages":300,"cycle_pages":0,"queue_length":10000}',
]
PATH = "/logs/run_id=r1/insertion_log.log"


def _lines(spark, lines):
    return spark.createDataFrame([(PATH, i + 1, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string")


def test_rates_from_totals(spark):
    samples = sm.import_samples(_lines(spark, LOG))
    start = sm.recover_run_start(samples).first()
    assert start["start_ts"] == dt.datetime(2022, 8, 1)
    curve = [r["delta_pages"] for r in sm.progress_curve(samples).collect()]
    assert curve == [100, 200, 0]
    rates = sorted((r["ts"], r["pages_ps"]) for r in sm.interval_rate(samples).collect())
    assert [round(p, 6) for _, p in rates] == [200.0, 400.0, 0.0]
    cumulative = sorted((r["ts"], r["tot_ps"]) for r in sm.cumulative_rate(samples).collect())
    assert [round(p, 6) for _, p in cumulative] == [200.0, 300.0, 150.0]
    summary = sm.run_summary(samples).first()
    assert (summary["pages"], summary["duration_s"], summary["rate"], summary["peak_queue"]) == (300, 2.0, 150.0, 10001)


@pytest.mark.parametrize(
    "line",
    ["", "   ", "connection reset by peer", '[2022-08-01T00:00:00.500Z] {"pages_ps":2.0', "[2022-08-01T00:00:00.500Z]",
     '[2022-08-01 00:00:00] {"pages_ps":1,"tot_ps":1,"total_pages":1,"cycle_pages":1}',
     '[2022-08-01T00:00:00Z] {"pages_ps":1,"tot_ps":1,"total_pages":1}'],
)
def test_bad_lines_are_flagged(spark, line):
    parsed = loadlog.parse_lines(_lines(spark, [line])).first()
    assert parsed["ok"] is False and parsed["ts"] is None and parsed["total_pages"] is None


def test_lines_are_parsed_once(spark, capsys):
    sm.import_samples(_lines(spark, ["a made-up line"])).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_offsets_and_missing_queue(spark):
    lines = ['[2022-08-01T02:00:00+02:00] {"pages_ps":1.5,"tot_ps":3.0,"total_pages":7,"cycle_pages":1}']
    parsed = loadlog.parse_lines(_lines(spark, lines)).first()
    assert parsed["ok"] and parsed["ts"] == dt.datetime(2022, 8, 1) and parsed["queue_length"] is None


def test_written_log_reads_back(spark, scratch):
    samples = sm.import_samples(_lines(spark, LOG))
    loadlog.write_load_log(samples, str(scratch / "logs"))
    back = sm.good_samples(loadlog.read_load_log(spark, str(scratch / "logs")))
    assert sorted(back.collect()) == sorted(samples.collect())
    lines = [r["line"] for r in loadlog.with_lines(samples).orderBy("ts").collect()]
    assert lines == LOG


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 10**9),
            st.floats(0, 1e6, allow_nan=False),
            st.floats(0, 1e6, allow_nan=False),
            st.integers(0, 10**12),
            st.integers(0, 10**6),
            st.one_of(st.none(), st.integers(0, 20000)),
        ),
        min_size=1,
        max_size=5,
        unique_by=lambda t: t[0],
    )
)
def test_format_parse_round_trip(spark, rows):
    base = dt.datetime(2022, 1, 1)
    data = [("r1", base + dt.timedelta(milliseconds=ms), a, b, c, d, q) for ms, a, b, c, d, q in rows]
    samples = spark.createDataFrame(
        data, "run_id string, ts timestamp, pages_ps double, tot_ps double, total_pages bigint, cycle_pages bigint, queue_length bigint"
    )
    lines = loadlog.with_lines(samples).select("line").collect()
    back = sm.import_samples(_lines(spark, [r["line"] for r in lines]))
    assert sorted(back.collect()) == sorted(samples.collect())


def test_line_numbers_exact_across_splits(spark, scratch):
    # Made-up log files, long enough for several input splits, with blank
    # and malformed lines among the samples.
    files = {}
    for run in ("a", "b"):
        lines = []
        for i in range(3000):
            if i % 97 == 5:
                lines.append("")
            elif i % 89 == 7:
                lines.append("not a sample line")
            else:
                lines.append(f'[2022-08-01T00:00:{i % 60:02d}.000Z] {{"pages_ps": {i}, "tot_ps": 1.0, "total_pages": {i}, "cycle_pages": 1}}')
        folder = scratch / "logs" / f"run_id={run}"
        folder.mkdir(parents=True)
        (folder / "log.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
        files[run] = lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = loadlog.read_lines(spark, str(scratch / "logs"))
        assert read.rdd.getNumPartitions() > 4
        got = sorted((r["path"].split("run_id=")[1][0], r["line_no"], r["line"]) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted((run, i + 1, line) for run, lines in files.items() for i, line in enumerate(lines))
    assert got == want
