"""Sizing and duplicate statistics over flat pages tagged with their dump.

Every statistic is one grouped aggregation with map-side partial results;
sketches (HyperLogLog for distinct counts, quantile summaries for sizes)
keep per-group state bounded however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiload.functions.convert import utf8_length
from wikiload.schemas import FLAT_COLUMNS


def text_size_stats(tagged: DataFrame) -> DataFrame:
    """Per dump: rows, null and empty texts, code points, UTF-8 bytes and
    the largest text in bytes."""
    text = F.col("revision_text")
    return tagged.groupBy("dump").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(text.isNull()).alias("null_texts"),
        F.count_if(text == "").alias("empty_texts"),
        F.coalesce(F.sum(F.char_length(text)), F.lit(0)).cast("bigint").alias("chars"),
        F.coalesce(F.sum(utf8_length(text)), F.lit(0)).cast("bigint").alias("bytes"),
        F.max(utf8_length(text)).cast("bigint").alias("max_bytes"),
    )


def approx_distinct_titles(tagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null titles per dump, plus an all-dumps row
    with a null dump (HyperLogLog++, relative error about ``rsd``)."""
    return (
        tagged.rollup("dump")
        .agg(F.approx_count_distinct("title", rsd).alias("distinct_titles"), F.grouping_id().alias("_g"))
        .select(F.when(F.col("_g") == 0, F.col("dump")).alias("dump"), "distinct_titles")
    )


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values. The JSON form keeps field boundaries and
    tells a null (field left out) from an empty string, so equal digests
    mean equal rows, nulls equal."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def duplicate_pages(tagged: DataFrame) -> DataFrame:
    """Page ids with more than one row: copies, the dumps holding them and
    whether all copies are equal in every column (nulls equal).

    Copies are compared by row digest, so the shuffle carries 32 bytes per
    row instead of its text; differing digests prove a difference.
    """
    per_id = tagged.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("dump")).alias("dumps"),
        F.min(row_digest(FLAT_COLUMNS)).alias("_lo"),
        F.max(row_digest(FLAT_COLUMNS)).alias("_hi"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "page_id", "copies", "dumps", (F.col("_lo") == F.col("_hi")).alias("identical")
    )


def title_collisions(flat: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct page ids, with the sorted ids."""
    pairs = flat.where(F.col("page_id").isNotNull() & F.col("title").isNotNull()).select("title", "page_id").distinct()
    return (
        pairs.groupBy("title")
        .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("page_id")).alias("ids"))
        .where(F.col("_n") >= 2)
        .select("title", "ids")
    )


def text_size_quantiles(rows: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of text size in UTF-8 bytes over non-null texts."""
    size = utf8_length(F.col("revision_text")).cast("bigint")
    agg = rows.where(F.col("revision_text").isNotNull()).agg(F.percentile_approx(size, list(qs), accuracy).alias("v"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value")))).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("bigint").alias("value")
    )


def namespace_summary(typed: DataFrame) -> DataFrame:
    """Per dump and namespace: pages, kept, skipped and failed pages, and
    the text size of kept pages in code points and UTF-8 bytes.

    Input is converted pages (see :func:`wikiload.operators.pages.coerce`)
    carrying ``dump`` and the namespace element ``ns`` as text. ``ns`` is
    reported as an integer; an absent or non-numeric namespace is null.
    ``skipped`` pages have other than one revision; ``failed`` pages have
    one but a value that does not convert. Sizing a load by namespace tells
    how much of a dump is articles and how much talk, user or template text.
    """
    n = F.size("revisions")
    clean = F.size("errors") == 0
    kept = (n == 1) & clean
    text = F.when(kept, F.get(F.col("revisions"), 0)["text"])
    return typed.groupBy("dump", F.col("ns").try_cast("int").alias("ns")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(kept).alias("kept"),
        F.count_if(n != 1).alias("skipped"),
        F.count_if((n == 1) & ~clean).alias("failed"),
        F.coalesce(F.sum(F.char_length(text)), F.lit(0)).cast("bigint").alias("chars"),
        F.coalesce(F.sum(utf8_length(text)), F.lit(0)).cast("bigint").alias("bytes"),
    )
