"""Tables that follow their dumps: right counts, equal content, untouched files stay."""

from __future__ import annotations

import datetime as dt

from wikiload.plans import mirror

FLAT = "dump string, seq long, page_id long, revision_id long, parent_id long, ts timestamp, sha1 string, is_redirect boolean, revision_text string, title string"


def test_tables_follow_the_dumps(spark, scratch):
    ts = dt.datetime(2024, 1, 1)
    dumps = {
        "a1": {1: "x", 2: "ä", 11: "same", 2**40: "too large an id"},
        "a2": {1: "X", 3: None, 11: "same"},
        "b1": {1: "b"},
    }
    flat = spark.createDataFrame([(d, i, p, 1, None, ts, "s", None, text, "T") for d, held in dumps.items() for i, (p, text) in enumerate(held.items())], FLAT)
    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    snapshots = [("a1", "a", days[0], "complete", 1, days[1]), ("a2", "a", days[1], "complete", 2, None), ("b1", "b", days[1], "complete", 1, None)]
    snapshots = spark.createDataFrame(snapshots, "dump string, wiki string, date date, status string, place int, next_date date")
    folder = str(scratch / "tables")
    mirror.mirror(flat, snapshots.where("place = 1"), folder, ids_per_range=10)
    before = set(mirror.read_tables(spark, folder).inputFiles())
    for _ in range(2):  # the second call has nothing to do
        got = mirror.mirror(flat, snapshots, folder, ids_per_range=10)
        assert sorted(map(tuple, got.collect())) == [
            ("a", days[0], 3, 0, 0, 0, 3, 7),
            ("a", days[1], 1, 1, 1, 1, 3, 5),
            ("b", days[1], 1, 0, 0, 0, 1, 1),
        ]
    rows = mirror.read_tables(spark, folder).collect()
    assert sorted((r["wiki"], r["page_id"], r["revision_text"]) for r in rows) == [("a", 1, "X"), ("a", 3, None), ("a", 11, "same"), ("b", 1, "b")]
    assert len(before & set(mirror.read_tables(spark, folder).inputFiles())) == 2  # page 11 and wiki b
    assert [r["page_id"] for r in mirror.read_tables(spark, folder, "b").collect()] == [1]
