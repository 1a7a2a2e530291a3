from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from wikiload.llm import exact

SCHEMA = "doc_id bigint, text string, print string, digest string, kept string"
DOCS = [
    (5, "same text"), (3, "same  text"), (9, "sametext"), (1, "Same text"), (2, None), (4, ""), (6, " \t\n"),
    (7, "é long " * 40), (8, "é long" * 40), (8, "é long" * 40), (None, "only"), (None, "only"), (10, "x y"), (11, "xy"),
]


def expected(docs):
    """Group by the text without white space, row by row."""
    groups = defaultdict(list)
    for i, (doc_id, text) in enumerate(docs):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is not None, doc_id or 0, i))
    rows = []
    for solid, members in groups.items():
        best = docs[min(members)[3]][0]
        rows += [(docs[m[3]][0], best, len(members), m == min(members), hashlib.sha256(solid.encode()).hexdigest()) for m in members]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("piece_chars", [16, exact.PIECE_CHARS])
def test_groups_equal_brute_force(spark, piece_chars):
    docs = spark.createDataFrame([(*d, "a", "b", "c") for d in DOCS], SCHEMA)
    found = exact.exact_duplicates(docs, piece_chars)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(DOCS)


def test_colliding_fingerprints_keep_different_texts_apart():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": ["ab", "ba", "a b", "b a"], "print": [{"size": 2, "a": 0, "b": 0}] * 4})
    digests = next(iter(exact._confirm(iter([batch])))).column("digest").to_pylist()
    assert digests[0] == digests[2] != digests[1] == digests[3]


def test_pieces_combine_to_the_fingerprint_of_the_whole(monkeypatch):
    text = "Some text, with spaces and é, " * 9
    whole = exact.fingerprints(pa.array([text]))[0]
    for cut in (0, 1, 50, len(text)):
        assert exact.combine(*exact.fingerprints(pa.array([text[:cut], text[cut:]]))) == whole
    monkeypatch.setattr(exact, "BLOCK", 13)
    assert exact.fingerprints(pa.array(["", text, None, text])) == [(0, 0, 0), whole, (0, 0, 0), whole]


def test_empty_table(spark):
    assert exact.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
