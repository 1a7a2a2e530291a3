"""Sizing and duplicate statistics on small made-up flat pages."""

from __future__ import annotations

import datetime as dt

from wikiload.operators import stats

TAGGED = (
    "dump string, page_id bigint, revision_id bigint, parent_id bigint, ts timestamp, sha1 string, "
    "is_redirect boolean, revision_text string, title string"
)


def test_duplicate_pages_against_brute_force(spark):
    t = dt.datetime(2022, 8, 1, 0, 0, 1)
    base = (10, None, t, "s", False, "text", "T")
    rows = [
        ("a", 1, *base),
        ("b", 1, *base),  # an identical copy in another dump
        ("a", 2, *base),
        ("a", 2, 10, None, t, "s", False, "", "T"),  # differs only in the text
        ("a", 3, 10, None, t, "s", False, None, "T"),
        ("b", 3, 10, None, t, "s", False, "", "T"),  # null against empty text
        ("a", 4, 10, -1, t, "s", False, "text", "T"),
        ("a", 4, *base),  # null against -1 parent
        ("a", 5, *base),  # one row only
        ("a", None, *base),
        ("b", None, *base),  # no id: never a duplicate
        ("a", 6, *base),
        ("a", 6, *base),
        ("b", 6, *base),  # three copies, two dumps
    ]
    df = spark.createDataFrame(rows, TAGGED)
    got = sorted(tuple(r) for r in stats.duplicate_pages(df).collect())
    want = []
    for pid in sorted({r[1] for r in rows if r[1] is not None}):
        copies = [r for r in rows if r[1] == pid]
        if len(copies) > 1:
            want.append((pid, len(copies), sorted({r[0] for r in copies}), len({r[1:] for r in copies}) == 1))
    assert got == [(p, c, d, i) for p, c, d, i in want]
    assert [w[3] for w in want] == [True, False, False, False, True]
