"""Block-file codec and its Spark scan and export."""

from __future__ import annotations

import datetime as dt
import struct
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wikiload.functions import zwi_codec
from wikiload.sources import zwi

# A hand-made inflated block of one record: page 1, title "A", revision 11,
# no parent, 2022-08-01T00:00:00Z, sha1 "s", text "é", not a redirect.
BLOCK = bytes.fromhex(
    "fe" "dd" "0100000000000000" "0100000041" "0b00000000000000" "ffffffffffffffff"
    "8017e76200000000" "0100000073" "02000000c3a9" "00" "d0"
)
RECORD = (1, "A", 11, None, 1659312000, "s", "é", False)


def _file(block: bytes, order: str = "<", magic: bytes = zwi_codec.MAGIC) -> bytes:
    stream = zlib.compress(block, 5)
    return magic + struct.pack(f"{order}I", len(stream)) + stream


def test_block_bytes_match_the_format():
    assert len(BLOCK) == 52
    assert zwi_codec.encode_block([RECORD]) == BLOCK


def test_decode_variants():
    assert zwi_codec.decode(_file(BLOCK)).records == [RECORD]
    big = zwi_codec.decode(_file(BLOCK, ">"))
    assert big.status == "ok" and big.big_endian_header and big.records == [RECORD]
    open_end = zwi_codec.decode(_file(BLOCK[:-1]))
    assert open_end.status == "ok" and open_end.no_end_tag
    trailing = zwi_codec.decode(_file(BLOCK) + b"junk")
    assert trailing.status == "ok" and trailing.trailing_bytes == 4
    nulls = zwi_codec.encode_block([(2, None, 12, 5, 0, None, "", True)])
    assert zwi_codec.decode(_file(nulls)).records == [(2, None, 12, 5, 0, None, "", True)]


@pytest.mark.parametrize(
    "content,status",
    [
        (_file(BLOCK, magic=b"\x00\x00"), "bad_magic"),
        (_file(BLOCK[1:]), "no_block_start"),
        (_file(BLOCK[:-1] + b"\x77\xd0"), "unknown_tag"),
        (_file(BLOCK)[:-5], "truncated"),
        (_file(b"\xfe\xdd\x01\x00"), "unknown_tag"),
    ],
)
def test_decode_rejects(content, status):
    assert zwi_codec.decode(content).status == status


records = st.tuples(
    st.integers(-(2**63), 2**63 - 1),
    st.one_of(st.none(), st.text(max_size=20)),
    st.integers(-(2**63), 2**63 - 1),
    st.one_of(st.none(), st.integers(0, 2**62)),
    st.integers(-(2**40), 2**40),
    st.one_of(st.none(), st.text(max_size=5)),
    st.one_of(st.none(), st.text(max_size=50)),
    st.booleans(),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(records, max_size=20))
def test_encode_decode_round_trip(rows):
    assert zwi_codec.decode(zwi_codec.encode_file(rows)).records == rows


def _flat(spark, n, start=1):
    rows = [
        (i, 100 + i, None if i % 3 == 0 else i - 1, dt.datetime(2022, 8, 1, 0, 0, i % 60), f"s{i}", i % 2 == 0, "tëxt" * i, f"T{i}")
        for i in range(start, start + n)
    ]
    return spark.createDataFrame(
        rows, "page_id bigint, revision_id bigint, parent_id bigint, ts timestamp, sha1 string, is_redirect boolean, revision_text string, title string"
    )


@pytest.mark.parametrize("rows,files", [(0, 0), (3, 1), (4, 2), (7, 3)])
def test_export_file_counts_and_round_trip(spark, scratch, rows, files):
    folder = str(scratch / "zwi")
    manifest = zwi.write_zwi(_flat(spark, rows), folder, pages_per_file=3).collect()
    assert len(manifest) == files
    assert sorted(m["file_name"] for m in manifest) == [f"{i:07d}.zwi" for i in range(1, files + 1)]
    if rows:
        back = zwi.read_zwi(spark, folder).drop("path", "file_no")
        assert back.exceptAll(_flat(spark, rows).select(*back.columns)).count() == 0
        assert back.count() == rows


def test_export_refuses_a_folder_with_block_files(spark, scratch):
    folder = str(scratch / "zwi")
    zwi.write_zwi(_flat(spark, 2), folder)
    with pytest.raises(FileExistsError):
        zwi.write_zwi(_flat(spark, 2), folder)
    zwi.write_zwi(_flat(spark, 2, start=10), folder, replace=True)
    assert sorted(r["page_id"] for r in zwi.read_zwi(spark, folder).collect()) == [10, 11]


def test_scan_of_given_files(spark, data_dir):
    files = spark.read.parquet(str(data_dir / "sf0.1" / "zwi_files.parquet"))
    checked = {r["path"]: r for r in zwi.check_files(files).collect()}
    decoded = zwi.decode_files(files)
    ok_total = sum(r["records"] for r in checked.values() if r["status"] == "ok")
    assert decoded.count() == ok_total


def test_single_pass_scan_matches_check_and_decode(spark, scratch):
    # Made-up files: two valid ones, deliberately broken ones and a
    # non-block file that is ignored.
    two = zwi_codec.encode_block([RECORD, (2, "B", 12, 11, 1659312001, "t", "x", True)])
    files = [
        ("/s/0000001.zwi", _file(BLOCK)),
        ("/s/0000002.zwi", _file(two, ">")),
        ("/s/0000003.zwi", _file(BLOCK, magic=b"\x00\x00")),
        ("/s/0000004.zwi", _file(BLOCK)[:-5]),
        ("/s/0000005.zwi", b""),
        ("/s/notes.txt", b"not a block file"),
    ]
    now = dt.datetime(2024, 1, 1)
    table = spark.createDataFrame(
        [(p, now, len(c), c) for p, c in files], "path string, modification_time timestamp, length bigint, content binary"
    )
    scan = zwi.scan_files(table, str(scratch / "scanned"))
    assert sorted(tuple(r) for r in scan.records.collect()) == sorted(tuple(r) for r in zwi.decode_files(table).collect())
    assert sorted(tuple(r) for r in scan.rejected.collect()) == sorted(tuple(r) for r in zwi.rejected_files(table).collect())
    assert scan.records.count() == 3
    assert {r["path"] for r in scan.rejected.collect()} == {"/s/0000003.zwi", "/s/0000004.zwi", "/s/0000005.zwi"}


def test_times_out_of_range_are_read_as_null(spark):
    records = [(i, "t", 2, None, seconds, "s", "text", False) for i, seconds in enumerate([0, 2**50, -(2**50), 253_402_300_799])]
    table = spark.createDataFrame([("/x/0000001.zwi", bytearray(zwi_codec.encode_file(records)))], "path string, content binary")
    found = {r["page_id"]: r["year"] for r in zwi.decode_files(table).selectExpr("page_id", "year(ts) as year").collect()}
    assert found == {0: 1970, 1: None, 2: None, 3: 9999}
