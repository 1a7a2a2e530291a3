"""Dump reading on small made-up dumps, including broken ones."""

from __future__ import annotations

import bz2
import datetime as dt
import random
import re
import string
from xml.sax.saxutils import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wikiload.operators import pages, stats
from wikiload.plans import convert
from wikiload.sources import dump

# A made-up dump with the awkward cases: entities, padding, a redirect tag,
# zero and two revisions, repeated titles, an empty text and a 33-bit id.
EDGE_DUMP = """<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/">
  <siteinfo><sitename>Fixture</sitename></siteinfo>
  <page><title>A &amp; B</title><ns>0</ns><id>1</id>
    <revision><id>11</id><parentid>5</parentid><timestamp>2022-08-01T00:00:01.900Z</timestamp>
      <contributor><username>u</username><id>999</id></contributor>
      <text xml:space="preserve">  é &lt;/page&gt; </text><sha1>s1</sha1></revision></page>
  <page><title>Tagged</title><id>2</id><redirect title="A &amp; B"/>
    <revision><id>12</id><timestamp>2022-08-01T00:00:02Z</timestamp><text>r</text><sha1>s2</sha1></revision></page>
  <page><title>Two</title><id>3</id><revision><id>13</id></revision><revision><id>14</id></revision></page>
  <page><title>Zero</title><id>4</id></page>
  <page><title>First</title><title>Last</title><id>5</id><is_redirect>YES</is_redirect>
    <revision><id>15</id><timestamp>2022-08-01T00:00:05Z</timestamp><text bytes="0"/><sha1>s5</sha1></revision></page>
  <page><title>Wide</title><id>2147483648</id>
    <revision><id>16</id><timestamp>2022-08-01T00:00:06Z</timestamp><sha1>s6</sha1></revision></page>
</mediawiki>
"""

# Made-up broken inputs: an unescaped ampersand, and a dump cut off mid-page.
BAD_AMP = """<mediawiki>
  <page><title>Fish & chips</title><id>7</id><revision><id>17</id><text>x</text></revision></page>
</mediawiki>
"""
CUT_OFF = """<mediawiki>
  <page><title>Fine</title><id>8</id><revision><id>18</id><text>y</text></revision></page>
  <page><title>Cut</title><id>9</id><revision><id>19</id><text>abc"""


# A made-up dump spread over namespaces: an article and its talk page, a
# page with two revisions, one whose id does not convert, one without a
# namespace, one with a non-numeric namespace and no revision, and a
# malformed page.
NS_DUMP = """<mediawiki>
  <page><title>Art</title><ns>0</ns><id>1</id><revision><id>1</id><timestamp>2022-08-01T00:00:00Z</timestamp><text>héllo</text></revision></page>
  <page><title>Talk:Art</title><ns>1</ns><id>2</id><revision><id>2</id><text>ab</text></revision></page>
  <page><title>Two</title><ns>0</ns><id>3</id><revision><id>3</id></revision><revision><id>4</id></revision></page>
  <page><title>Bad</title><ns>0</ns><id>x</id><revision><id>5</id><text>zzz</text></revision></page>
  <page><title>NoNs</title><id>6</id><revision><id>6</id><text>€</text></revision></page>
  <page><title>Odd</title><ns>main</ns><id>7</id></page>
  <page><title>Fish & chips</title><ns>0</ns><id>8</id><revision><id>8</id><text>x</text></revision></page>
</mediawiki>
"""


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    with bz2.open(folder / name, "wt", encoding="utf-8") as out:
        out.write(text)


def test_edge_dump_pages(spark, scratch):
    _write(scratch / "dumps", "edge.xml.bz2", EDGE_DUMP)
    raw = dump.read_dump(spark, str(scratch / "dumps"))
    by_title = {r["title"]: r for r in raw.collect()}
    assert set(by_title) == {"A & B", "Tagged", "Two", "Zero", "Last", "Wide"}
    first = by_title["A & B"]["revision"][0]
    assert first["id"] == "11" and first["text"] == "  é </page> "
    assert by_title["Tagged"]["redirect"]["_title"] == "A & B"
    assert by_title["Zero"]["revision"] == []
    assert by_title["Last"]["revision"][0]["text"] == ""

    flat = {r["page_id"]: r for r in pages.flat_pages(raw).collect()}
    assert sorted(flat) == [1, 2, 5, 2147483648]
    assert flat[1]["ts"] == dt.datetime(2022, 8, 1, 0, 0, 1)
    assert flat[1]["revision_id"] == 11
    assert flat[2]["parent_id"] is None and flat[2]["is_redirect"] is False
    assert flat[5]["is_redirect"] is True and flat[5]["title"] == "Last"
    assert flat[2147483648]["revision_text"] is None

    skipped = {r["title"]: (r["revisions"], r["reason"]) for r in pages.skipped_pages(raw).collect()}
    assert skipped == {"Two": (2, "multiple_revisions"), "Zero": (0, "no_revision")}


def test_redirect_tag_detection(spark, scratch):
    _write(scratch / "dumps", "edge.xml.bz2", EDGE_DUMP)
    raw = dump.read_dump(spark, str(scratch / "dumps"))
    plain = {r["title"]: r["flag"] for r in pages.with_redirect_flag(raw).collect()}
    tagged = {r["title"]: r["flag"] for r in pages.with_redirect_flag(raw, detect_tag=True).collect()}
    assert plain["Tagged"] is False and tagged["Tagged"] is True
    assert plain["Last"] is True


def test_corrupt_pages_are_reported(spark, scratch):
    _write(scratch / "dumps", "amp.xml.bz2", BAD_AMP)
    _write(scratch / "dumps", "cut.xml.bz2", CUT_OFF)
    raw = dump.read_dump(spark, str(scratch / "dumps"))
    corrupt = raw.where(F.col("_corrupt_record").isNotNull()).select("dump", "_corrupt_record", "title").collect()
    assert sorted(r["dump"] for r in corrupt) == ["amp.xml.bz2", "cut.xml.bz2"]
    assert all(r["title"] is None for r in corrupt)
    cut = [r["_corrupt_record"] for r in corrupt if r["dump"] == "cut.xml.bz2"][0]
    assert cut.startswith("<page><title>Cut</title>") and cut.endswith("<text>abc")
    fine = raw.where(F.col("title") == "Fine").count()
    assert fine == 1


def test_split_reading_matches_xml_source(spark, scratch):
    # A made-up dump large enough for several bzip2 blocks and input splits.
    rng = random.Random(7)
    words = ["".join(rng.choice(string.ascii_lowercase + "éø") for _ in range(rng.randint(2, 9))) for _ in range(5000)]
    body = "".join(
        f"  <page><title>P{i}</title><id>{i}</id><revision><id>{i * 10}</id><timestamp>2022-08-01T00:00:00Z</timestamp>"
        f"<text>{' '.join(rng.choice(words) for _ in range(60))} &amp; {i}</text></revision></page>\n"
        for i in range(1, 4001)
    )
    _write(scratch / "big", "big.xml.bz2", f"<mediawiki>\n{body}</mediawiki>\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        texts = dump.read_dump_texts(spark, str(scratch / "big"))
        assert texts.rdd.getNumPartitions() > 1
        split = dump.read_dump(spark, str(scratch / "big")).drop("seq", "dump")
        whole = dump.read_dump_xml_source(spark, str(scratch / "big")).drop("seq", "dump")
        assert split.count() == 4000
        assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_fragments_and_files_agree(spark, data_dir, scratch):
    fragments = spark.read.parquet(str(data_dir / "odd" / "dump_pages.parquet"))
    by_fragments = dump.scan_fragments(fragments).drop("seq")
    ordered = sorted(fragments.select("dump", "seq", "xml").collect(), key=lambda r: (r["dump"], r["seq"]))
    for name in {r["dump"] for r in ordered}:
        _write(scratch / "files", name, "".join(r["xml"] for r in ordered if r["dump"] == name))
    by_files = dump.read_dump(spark, str(scratch / "files")).drop("seq")
    assert by_fragments.exceptAll(by_files).count() == 0
    assert by_files.exceptAll(by_fragments).count() == 0


def test_namespace_summary(spark, scratch):
    _write(scratch / "dumps", "ns.xml.bz2", NS_DUMP)
    raw = dump.read_dump(spark, str(scratch / "dumps"), extra_fields=("ns",))
    assert raw.columns[:3] == ["dump", "seq", "ns"]
    got = sorted(
        (tuple(r) for r in stats.namespace_summary(pages.coerce(raw)).collect()),
        key=lambda r: (r[1] is None, r[1] or 0),
    )
    # dump, ns, pages, kept, skipped, failed, chars, bytes
    assert got == [
        ("ns.xml.bz2", 0, 3, 1, 1, 1, 5, 6),
        ("ns.xml.bz2", 1, 1, 1, 0, 0, 2, 2),
        ("ns.xml.bz2", None, 2, 1, 1, 0, 1, 3),
    ]
    without = dump.read_dump(spark, str(scratch / "dumps"))
    assert without.drop("seq").exceptAll(raw.drop("seq", "ns")).count() == 0


def _fragment_table(spark, folder, dumps):
    """Dump texts split after each closing page tag, as a dump_pages table."""
    rows = []
    for name, text in dumps.items():
        for seq, piece in enumerate(p for p in re.split(r"(?<=</page>)", text) if p):
            rows.append((len(rows), name, seq, piece))
    spark.createDataFrame(rows, "frag_id bigint, dump string, seq bigint, xml string").write.parquet(str(folder / "dump_pages.parquet"))


def test_dump_file_summary(spark, scratch):
    _fragment_table(spark, scratch, {"edge": EDGE_DUMP, "cut": CUT_OFF, "amp": BAD_AMP})
    got = sorted(tuple(r) for r in convert.dump_file_summary(spark, str(scratch)).collect())
    # dump, pages, corrupt, kept, skipped, min_page_id, max_page_id, truncated
    assert got == [
        ("amp", 1, 1, 0, 0, None, None, False),
        ("cut", 2, 1, 1, 0, 8, 8, True),
        ("edge", 6, 0, 4, 2, 1, 2147483648, False),
    ]


# Made-up page values for the round trip: any printable text, including
# markup characters, quotes, non-Latin letters and surrounding spaces.
_TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\r") | st.sampled_from(["\n", "\t"]),
    min_size=1,
    max_size=40,
)
_PAGES = st.lists(
    st.tuples(_TEXT, st.integers(0, 2**40), st.lists(st.tuples(st.integers(0, 2**40), _TEXT), max_size=3)),
    min_size=1,
    max_size=15,
)


@settings(max_examples=15, deadline=None)
@given(_PAGES)
def test_rendered_pages_parse_back_exactly(spark, generated):
    body = "".join(
        f"<page><title>{escape(title)}</title><id>{pid}</id>"
        + "".join(f"<revision><id>{rid}</id><text>{escape(text)}</text></revision>" for rid, text in revs)
        + "</page>\n"
        for title, pid, revs in generated
    )
    pieces = [p for p in re.split(r"(?<=</page>)", f"<mediawiki>\n{body}</mediawiki>\n") if p]
    fragments = spark.createDataFrame([("d", i, p) for i, p in enumerate(pieces)], "dump string, seq bigint, xml string")
    got = sorted(
        (r["seq"], r["title"], r["id"], [(v["id"], v["text"]) for v in r["revision"]])
        for r in dump.scan_fragments(fragments).collect()
    )
    want = [(i, t, str(p), [(str(rid), text) for rid, text in revs]) for i, (t, p, revs) in enumerate(generated)]
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_namespace_summary_adds_up_to_dump_reports(spark, data_dir, scale):
    tables = str(data_dir / scale)
    by_ns = {}
    for r in convert.dump_namespace_summary(spark, tables).collect():
        total = by_ns.setdefault(r["dump"], [0, 0, 0, 0, 0])
        for i, name in enumerate(("pages", "kept", "skipped", "chars", "bytes")):
            total[i] += r[name]
    files = {r["dump"]: r for r in convert.dump_file_summary(spark, tables).collect()}
    sizes = {r["dump"]: r for r in convert.text_size_stats(spark, tables).collect()}
    assert set(by_ns) <= set(files)
    for name, (pages_seen, kept, skipped, chars, size) in by_ns.items():
        summary = files[name]
        assert pages_seen == summary["pages"] - summary["corrupt"]
        assert (kept, skipped) == (summary["kept"], summary["skipped"])
        assert (chars, size) == (sizes[name]["chars"], sizes[name]["bytes"])


def test_page_without_closing_tag_spoils_no_other(spark, scratch):
    page = "<page><title>{0}</title><id>{0}</id><revision><id>1</id><text>{1}</text></revision></page>"
    first, unclosed, last = page.format(1, "x"), page.format(2, "y").removesuffix("</page>"), page.format(3, "<![CDATA[</mediawiki>]]>")
    text = f"<mediawiki>\n{first}\n{unclosed}\n{last}\n"
    (scratch / "dumps").mkdir()
    (scratch / "dumps" / "a.xml").write_text(text)
    cuts = [part + "</page>" for part in text.split("</page>")[:-1]] + ["\n"]
    fragments = spark.createDataFrame([(i, "a.xml", i, xml) for i, xml in enumerate(cuts)], "frag_id long, dump string, seq long, xml string")
    for pages in (dump.scan_fragments(fragments), dump.read_dump(spark, str(scratch / "dumps"))):
        rows = pages.collect()
        assert sorted(r["id"] for r in rows if r["id"]) == ["1", "3"]
        assert [r["_corrupt_record"].strip() for r in rows if not r["id"]] == [unclosed]
    # The closing tag of the dump stands in a page's text only, so this dump is cut off.
    fragments.write.parquet(str(scratch / "dump_pages.parquet"))
    summary = convert.dump_file_summary(spark, str(scratch)).first()
    assert (summary["pages"], summary["corrupt"], summary["kept"], summary["truncated"]) == (3, 1, 2, True)
