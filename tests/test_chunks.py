"""Stored texts come back byte for byte, and common parts are stored once."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from wikiload.operators import chunks

SCHEMA = "wiki string, page_id long, valid_from date, revision_text string"


def pieces(text: str, reach: int) -> list[bytes]:
    data = text.encode()
    ends = [0, *chunks.cut_places(np.frombuffer(data, np.uint8), reach), len(data)]
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def random_text(seed: int, size: int) -> str:
    return "".join(random.Random(seed).choices("abcdefghij äß€😀", k=size))


def test_cuts_are_local_and_between_characters(monkeypatch):
    text = random_text(1, 20000)
    whole = pieces(text, 50)
    assert len(whole) > 100 and b"".join(whole) == text.encode()
    assert all(piece.decode() and len(piece) > 50 for piece in whole[1:-1])
    changed = pieces(text[:9000] + "new words" + text[9000:], 50)
    assert len(set(changed) - set(whole)) <= 4
    monkeypatch.setattr(chunks, "BLOCK", 777)
    assert pieces(text, 50) == whole
    assert pieces("a" * 5000, 50)[1:-1] == pieces("a" * 6000, 50)[1:-1]  # no cuts in the middle of equal bytes


def test_store_rebuilds_texts_and_only_grows(spark, scratch):
    folder, days = str(scratch / "store"), [dt.date(2024, 1, d) for d in (1, 2)]
    long = random_text(2, 4000)
    first = [("w", 1, days[0], long), ("w", 2, days[0], long), ("w", 3, days[0], None), ("w", 4, days[0], ""), ("v", 1, days[0], "x")]
    second = [("w", 1, days[1], long[:2000] + "!" + long[2000:]), ("w", 4, days[1], "x")]
    chunks.add_versions(spark.createDataFrame(first, SCHEMA), folder, 50)
    stored = {r["digest"]: r["text"] for r in chunks._read(spark, f"{folder}/chunks", chunks.CHUNKS).collect()}
    for _ in range(2):  # adding the same versions again changes nothing
        chunks.add_versions(spark.createDataFrame(second, SCHEMA), folder, 50)
    after = chunks._read(spark, f"{folder}/chunks", chunks.CHUNKS).collect()
    assert len({r["digest"] for r in after}) == len(after) and stored.items() <= {r["digest"]: r["text"] for r in after}.items()

    rows = chunks.read_versions(spark, folder).collect()
    assert sorted((r[:4] for r in rows), key=str) == sorted([*first, *second], key=str)
    seen: set[bytes] = set()
    for row in sorted(rows, key=lambda r: (r["valid_from"], r["wiki"], r["page_id"])):
        own = [p for p in pieces(row["revision_text"] or "", 50) if p]
        assert (row["text_bytes"], row["chunks"]) == (sum(map(len, own)), len(own))
        assert row["new_bytes"] == sum(map(len, set(own) - seen))
        seen |= set(own)
    assert sum(r["new_bytes"] for r in rows) == sum(r["size"] for r in after)
