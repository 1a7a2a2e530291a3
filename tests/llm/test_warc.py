from __future__ import annotations

import io
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from wikiload.llm import warc

DATE = "2024-01-02T03:04:05Z"


def test_round_trip_with_dictionary_and_revisits(spark, scratch):
    long = "<p>same page</p>" * 100
    pages = [(i, f"http://a.b/{i}", f"<html>page {i} " + "text " * (i % 50)) for i in range(300)]
    pages += [(1000, "http://x/\r\nA: b", long), (1002, None, long), (1001, "u", long), (None, "u", long), (1003, "u", "tiny"), (1004, "u", "tiny"), (1005, "u", None), (1006, "u", "")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    marked = warc.with_revisits(table, payload, "page_id", 1000, "seen")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("")))
    records = marked.select(name(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), F.when(F.col("seen.original").isNotNull(), name(F.col("seen.original"))).alias("refers_to"), payload.alias("payload"))
    dictionary = warc.train_dictionary(table, "html")
    assert dictionary
    manifest = warc.write_archives(records, str(scratch), DATE, dictionary, archive_bytes=2000)
    assert manifest.count() > 3 and manifest.agg(F.sum("records")).first()[0] == len(pages)
    found = {r["record_id"]: r for r in warc.read_archives(manifest).collect()}
    assert len(found) == len(pages) and not any(r["fault"] for r in found.values())
    for page_id, url, html in pages:
        row, full = found[f"urn:page:{'' if page_id is None else page_id}"], (html or "").encode()
        revisit = html == long and page_id != 1002
        assert (row["type"], row["refers_to"]) == (("revisit", "urn:page:1002") if revisit else ("response", None))
        assert row["payload_bytes"] == len(full) and row["payload_digest"] == warc.hashlib.sha1(full).hexdigest()
        assert row["payload"] == (None if revisit else full)


def archive(*frames, dictionary=b""):
    return struct.pack("<II", warc.DICTIONARY_MAGIC, len(dictionary)) + dictionary + b"".join(frames)


def test_faults_are_reported(spark, scratch):
    """The archives are damaged on purpose."""
    good = warc.encode_record("urn:1", "http://a", None, b"payload", DATE)
    pack = zstandard.ZstdCompressor().compress
    files = {
        "good": (archive(pack(good), struct.pack("<II", 0x184D2A50, 3) + b"abc", pack(good)), [None, None]),
        "length": (archive(pack(good.replace(b"payload", b"payloads"))), ["the length is not that of the block"]),
        "digest": (archive(pack(good.replace(b"payload", b"PAYLOAD")), pack(good)), ["the digest is not that of the payload", None]),
        "header": (archive(pack(b"hello")), ["not a WARC header, without warc-type, warc-record-id, warc-date, content-length"]),
        "cut": (archive(pack(good), pack(good)[:-3]), [None, "cut off in a frame"]),
        "junk": (archive(pack(good), b"junk"), [None, "no frame where one should begin"]),
        "none": (b"", []),
    }
    for name, (data, _) in files.items():
        (scratch / name).write_bytes(data)
    manifest = spark.createDataFrame([(str(scratch / n),) for n in files], "path string")
    rows = warc.read_archives(manifest).collect()
    for name, (_, faults) in files.items():
        assert [r["fault"] for r in rows if r["path"].endswith(name)] == faults


def test_dictionary_may_be_compressed():
    samples = [f"record {i} of the same kind, number {i * i}".encode() * 3 for i in range(500)]
    dictionary = zstandard.train_dictionary(2000, samples)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(samples[7])
    for held in (dictionary.as_bytes(), zstandard.ZstdCompressor().compress(dictionary.as_bytes())):
        assert list(warc.frames(io.BytesIO(archive(frame, frame, dictionary=held)))) == [samples[7]] * 2
    with pytest.raises(ValueError, match="broken frame"):
        list(warc.frames(io.BytesIO(archive(frame))))


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "record_id string, target_uri string, refers_to string, payload binary")
    manifest = warc.write_archives(empty, str(scratch), DATE)
    assert manifest.count() == 0 and warc.read_archives(manifest).count() == 0
