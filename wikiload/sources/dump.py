"""Reading MediaWiki XML dumps into pages with nested revisions.

A dump is one large XML file, usually bzip2-compressed. Spark's XML source
reads such a file in a single task, so instead the file is read as text
split at the ``<page>`` tag: Hadoop's bzip2 codec is splittable, so every
block of the file is decompressed and parsed by its own task. Each piece is
one page element (dumps escape ``<`` inside text, so the tag cannot occur
in a value), and ``from_xml`` parses it against the declared page schema.

Two inputs share one parser:

* :func:`read_dump_texts` reads dump files from storage.
* :func:`fragment_page_texts` takes dump text already split after each
  ``</page>`` (columns ``dump``, ``seq``, ``xml``), the form in which dumps
  are often shipped to a table.

Both yield one row per page element with ``dump``, ``seq``, ``page_xml``
and ``complete`` (false when the page has no closing tag, i.e. it was cut
off). :func:`parse_pages` turns those rows into the raw page table, every
scalar still text, with malformed pages kept as ``_corrupt_record``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiload.functions.convert import file_name
from wikiload.schemas import RAW_PAGE, RAW_PAGE_COLUMNS

PAGE_OPEN = "<page>"
PAGE_CLOSE = "</page>"
ROOT_CLOSE = "</mediawiki>"
# A task reads at most 67 million pages, more than fit in a split of 128 MB.
PLACE_BITS = 26

# Options for the page parser: keep whitespace around text (article text is
# significant), and keep malformed pages instead of failing the job.
XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def _upto_last_close(text: Column) -> Column:
    """Text up to and including the last ``</page>``."""
    # Position of the last closing tag, found on the reversed string.
    rev_pos = F.instr(F.reverse(text), PAGE_CLOSE[::-1])
    end = F.length(text) - rev_pos + 1
    return F.substring(text, F.lit(1), end)


def fragment_page_texts(fragments: DataFrame, carry: Sequence[str] = (), keep_unpaged: bool = False) -> DataFrame:
    """Page texts from dump fragments split after each ``</page>``.

    ``fragments`` has ``dump``, ``seq`` and ``xml``; a dump is its fragments
    joined in ``seq`` order. A fragment without ``<page>`` (the trailing
    ``</mediawiki>`` line) yields nothing; the ``<mediawiki>`` and
    ``<siteinfo>`` header in front of the first page is cut away. A page
    without a closing tag ends where the next page begins, so it spoils no
    other page; such pages have the ``seq`` of the next closed one.

    ``carry`` names input columns to pass through after ``seq``. With
    ``keep_unpaged`` fragments without a page are kept too, with a null
    ``page_xml`` and ``has_page`` false, so one scan can also look at them.
    """
    after_tags = F.slice(F.split("xml", PAGE_OPEN), 2, 2**31 - 1)
    explode = F.explode_outer if keep_unpaged else F.explode
    pieces = fragments.select("dump", "seq", *carry, explode(after_tags).alias("_piece"))
    page = F.concat(F.lit(PAGE_OPEN), "_piece")
    complete = F.contains("_piece", F.lit(PAGE_CLOSE))
    cols = ["dump", "seq", *carry, F.when(complete, _upto_last_close(page)).otherwise(page).alias("page_xml"), complete.alias("complete")]
    if keep_unpaged:
        return pieces.select(*cols, F.col("_piece").isNotNull().alias("has_page"))
    return pieces.select(*cols)


def is_header(piece: Column) -> Column:
    """Whether text split at ``<page>`` is what stands before the first page.

    It begins with the XML declaration or the root element, which no page
    does; the text of a page may hold either.
    """
    return piece.rlike(r"^[\s\x{FEFF}]*<(\?xml|mediawiki)")


def read_dump_texts(spark: SparkSession, path: str | list[str], **text_options: str) -> DataFrame:
    """Page texts of the dump files at ``path`` (a file, folder or glob).

    Files are read as text split at ``<page>``; ``.bz2`` and other Hadoop
    codecs are decompressed in parallel splits. ``dump`` is the file name.
    ``seq`` is an ordering key (split start and row position), not a dense
    number. Header pieces (before the first page) are dropped, and text
    after the last ``</page>`` of a piece (white space, ``</mediawiki>``) is
    cut away.
    """
    raw = (
        spark.read.options(lineSep=PAGE_OPEN, **text_options)
        .text(path)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )
    )
    pieces = raw.where(~is_header(F.col("value")))
    body = F.concat(F.lit(PAGE_OPEN), F.col("value"))
    complete = F.col("value").contains(PAGE_CLOSE)
    return pieces.select(
        file_name(F.col("file_path")).alias("dump"),
        # Split start in the high bits (files up to 128 GB), position within the task below it.
        (F.col("block_start") * F.lit(1 << PLACE_BITS) + F.monotonically_increasing_id() % F.lit(1 << PLACE_BITS)).alias("seq"),
        F.when(complete, _upto_last_close(body)).otherwise(body).alias("page_xml"),
        complete.alias("complete"),
    )


def parse_pages(texts: DataFrame, extra_fields: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Parse page texts into raw pages, keeping ``dump`` and ``seq``.

    Output columns: ``dump``, ``seq`` and the raw page columns. Every scalar
    stays text; a missing element is null and an empty one ''. A page with
    no revision gets an empty array. A page that is not well-formed, or was
    cut off, has only ``_corrupt_record`` set, holding its raw text.

    ``extra_fields`` names further scalar page elements (such as ``ns``) to
    read as text; they come after ``seq`` and ride along as extra columns
    through the page operators. ``carry`` names columns of ``texts`` passed
    through unchanged, right after ``seq``.
    """
    schema = T.StructType(
        [*[T.StructField(name, T.StringType()) for name in extra_fields if name not in RAW_PAGE_COLUMNS], *RAW_PAGE.fields]
    )
    extras = [f.name for f in schema.fields if f.name not in RAW_PAGE_COLUMNS]
    # The parse sits inside a generator so that later filters on its fields
    # are not pushed below it, which would parse every page twice.
    parsed = texts.select(
        "dump",
        "seq",
        *carry,
        "page_xml",
        "complete",
        F.inline(F.array(F.struct(F.from_xml(F.col("page_xml"), schema, XML_OPTIONS).alias("p")))),
    )
    bad = (~F.col("complete")) | F.col("p._corrupt_record").isNotNull()
    empty_revisions = F.array().cast(RAW_PAGE["revision"].dataType)
    cols = [F.when(~bad, F.col(f"p.{name}")).alias(name) for name in extras]
    for name in RAW_PAGE_COLUMNS:
        if name == "_corrupt_record":
            cols.append(F.when(bad, F.col("page_xml")).alias(name))
        elif name == "revision":
            cols.append(F.when(~bad, F.coalesce(F.col("p.revision"), empty_revisions)).alias(name))
        else:
            cols.append(F.when(~bad, F.col(f"p.{name}")).alias(name))
    return parsed.select("dump", "seq", *carry, *cols)


def scan_fragments(fragments: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Raw pages (with ``dump`` and ``seq``) from split dump text."""
    return parse_pages(fragment_page_texts(fragments), extra_fields)


def read_dump(spark: SparkSession, path: str | list[str], extra_fields: Sequence[str] = ()) -> DataFrame:
    """Raw pages (with ``dump`` and ``seq``) from dump files at ``path``."""
    return parse_pages(read_dump_texts(spark, path), extra_fields)


def read_dump_xml_source(spark: SparkSession, path: str) -> DataFrame:
    """Raw pages through Spark's XML source, one task per file.

    A fallback for dumps whose page tags carry attributes or occur inside
    CDATA or comments, where splitting the text at ``<page>`` would cut a
    page apart.
    """
    return (
        spark.read.format("xml")
        .options(rowTag="page", **XML_OPTIONS)
        .schema(RAW_PAGE)
        .load(path)
        .withColumn("revision", F.coalesce(F.col("revision"), F.array().cast(RAW_PAGE["revision"].dataType)))
        .select(file_name(F.col("_metadata.file_path")).alias("dump"), F.lit(None).cast("bigint").alias("seq"), *RAW_PAGE_COLUMNS)
    )
