"""Page-level operators: conversion, revision filters, flattening, counts.

All operators are narrow (no shuffle) except :func:`page_counts`, which is a
single global aggregate with map-side partial counts. Extra columns of the
input (such as ``dump`` and ``seq``) are carried through where noted so that
whole jobs can report per dump.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiload.functions.convert import to_bool, to_long, to_timestamp_utc, whole_seconds
from wikiload.schemas import FLAT_COLUMNS, RAW_PAGE_COLUMNS, RAW_REVISION, TYPED_REVISION

# Field names reported by the converter, in sorted order.
ERROR_FIELDS = ("id", "is_redirect", "revision.id", "revision.parentid", "revision.timestamp")

_RAW_NON_CORRUPT = [c for c in RAW_PAGE_COLUMNS if c != "_corrupt_record"]


def _revisions(raw: Column | None = None) -> Column:
    """The revision array, empty when null."""
    col = F.col("revision") if raw is None else raw
    return F.coalesce(col, F.array().cast(T.ArrayType(RAW_REVISION)))


def revision_count() -> Column:
    """Number of revisions (0 when null), read through one small field so
    that a Parquet scan of raw pages can skip the revision text."""
    return F.size(F.coalesce(F.col("revision.id"), F.array().cast(T.ArrayType(T.StringType()))))


def _extra(df: DataFrame, known: list[str]) -> list[str]:
    return [c for c in df.columns if c not in known]


def well_formed(raw: DataFrame) -> DataFrame:
    """Raw pages that parsed (``_corrupt_record`` is null)."""
    return raw.where(F.col("_corrupt_record").isNull())


def _coerced_columns(raw: DataFrame) -> list:
    """Select list converting raw page columns (see :func:`coerce`)."""
    extra = _extra(raw, RAW_PAGE_COLUMNS)
    page_id, id_failed = to_long(F.col("id"))
    flag, flag_failed = to_bool(F.col("is_redirect"))
    revs = _revisions()

    def typed(r: Column) -> Column:
        return F.struct(
            to_long(r["id"])[0].alias("id"),
            to_long(r["parentid"])[0].alias("parentid"),
            to_timestamp_utc(r["timestamp"])[0].alias("timestamp"),
            r["sha1"].alias("sha1"),
            r["text"].alias("text"),
        )

    rev_failed = {
        "revision.id": F.exists(revs, lambda r: to_long(r["id"])[1]),
        "revision.parentid": F.exists(revs, lambda r: to_long(r["parentid"])[1]),
        "revision.timestamp": F.exists(revs, lambda r: to_timestamp_utc(r["timestamp"])[1]),
    }
    failed = {"id": id_failed, "is_redirect": flag_failed, **rev_failed}
    errors = F.filter(
        F.array(*[F.when(failed[name], F.lit(name)) for name in ERROR_FIELDS]),
        lambda e: e.isNotNull(),
    )
    return [
        *extra,
        "title",
        page_id.alias("id"),
        flag.alias("is_redirect"),
        "redirect",
        F.transform(revs, typed).cast(T.ArrayType(TYPED_REVISION)).alias("revisions"),
        errors.alias("errors"),
    ]


def coerce(raw: DataFrame) -> DataFrame:
    """Convert raw page text to declared types, flagging bad values.

    One row per well-formed raw page. ``id`` and revision ids become bigint,
    ``is_redirect`` boolean and ``timestamp`` a UTC timestamp; a value that
    fails becomes null and its field name is listed once in ``errors``
    (sorted). A null revision array becomes empty. Extra input columns are
    kept in front.
    """
    return well_formed(raw).select(*_coerced_columns(raw))


def coerce_all(raw: DataFrame) -> DataFrame:
    """:func:`coerce` over every row, keeping ``_corrupt_record``, so one
    pass can count corrupt, skipped and kept pages together."""
    return raw.select(*_coerced_columns(raw), "_corrupt_record")


def coercion_errors(raw: DataFrame) -> DataFrame:
    """One row per raw value that fails conversion.

    Columns: extra input columns, ``title``, ``id`` (text), ``field``,
    ``revision_index`` (1-based, null for page fields) and ``value`` (the raw
    text). Null values never fail; repeated pages give repeated rows.
    """
    extra = _extra(raw, RAW_PAGE_COLUMNS)

    def entry(field: str, index: Column, value: Column, failed: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            index.cast("int").alias("revision_index"),
            value.alias("value"),
            failed.alias("failed"),
        )

    null_index = F.lit(None).cast("int")
    page_entries = F.array(
        entry("id", null_index, F.col("id"), to_long(F.col("id"))[1]),
        entry("is_redirect", null_index, F.col("is_redirect"), to_bool(F.col("is_redirect"))[1]),
    )
    # Walk the three checked fields by position rather than the revision
    # structs, so a Parquet scan of raw pages need not read revision text.
    rev_ids = F.coalesce(F.col("revision.id"), F.array().cast(T.ArrayType(T.StringType())))
    parent_ids = F.col("revision.parentid")
    times = F.col("revision.timestamp")
    rev_entries = F.flatten(
        F.transform(
            rev_ids,
            lambda rid, i: F.array(
                entry("revision.id", i + 1, rid, to_long(rid)[1]),
                entry("revision.parentid", i + 1, F.get(parent_ids, i), to_long(F.get(parent_ids, i))[1]),
                entry("revision.timestamp", i + 1, F.get(times, i), to_timestamp_utc(F.get(times, i))[1]),
            ),
        )
    )
    failing = F.filter(F.concat(page_entries, rev_entries), lambda e: e["failed"])
    return (
        well_formed(raw)
        .select(*extra, "title", "id", F.explode(failing).alias("e"))
        .select(*extra, "title", "id", "e.field", "e.revision_index", "e.value")
    )


def single_revision(raw: DataFrame) -> DataFrame:
    """Well-formed pages with exactly one revision, values untouched.

    Pages with several revisions are dropped whole; none is picked.
    """
    extra = _extra(raw, RAW_PAGE_COLUMNS)
    return well_formed(raw).where(revision_count() == 1).select(*extra, *_RAW_NON_CORRUPT)


def skipped_pages(raw: DataFrame) -> DataFrame:
    """Well-formed pages dropped for their revision count, with the reason."""
    extra = _extra(raw, RAW_PAGE_COLUMNS)
    n = revision_count()
    return (
        well_formed(raw)
        .where(n != 1)
        .select(
            *extra,
            "title",
            "id",
            n.cast("int").alias("revisions"),
            F.when(n == 0, F.lit("no_revision")).otherwise(F.lit("multiple_revisions")).alias("reason"),
        )
    )


def with_redirect_flag(raw: DataFrame, detect_tag: bool = False) -> DataFrame:
    """A non-null redirect flag per well-formed page.

    The ``is_redirect`` element is converted (false when absent); with
    ``detect_tag`` the ``<redirect>`` tag also sets it, which real dumps
    need because they mark redirects only with that tag. Pages whose
    ``is_redirect`` text does not convert are left out.
    """
    extra = _extra(raw, RAW_PAGE_COLUMNS)
    value, failed = to_bool(F.col("is_redirect"))
    has_tag = F.col("redirect").isNotNull()
    flag = F.coalesce(value, F.lit(False))
    if detect_tag:
        flag = flag | has_tag
    return (
        well_formed(raw)
        .where(~failed)
        .select(*extra, "title", "id", has_tag.alias("has_tag"), F.lit(detect_tag).alias("detect_tag"), flag.alias("flag"))
    )


def flatten(typed: DataFrame) -> DataFrame:
    """Combine each cleanly converted single-revision page with its revision.

    Input is :func:`coerce` output. Pages with any conversion error, or a
    revision count other than one, are left out. Time is cut to whole
    seconds; a null flag becomes false. Extra input columns are kept in
    front of the eight flat columns.
    """
    extra = _extra(typed, ["title", "id", "is_redirect", "redirect", "revisions", "errors"])
    rev = F.get(F.col("revisions"), 0)
    return typed.where((F.size("revisions") == 1) & (F.size("errors") == 0)).select(
        *extra,
        F.col("id").alias("page_id"),
        rev["id"].alias("revision_id"),
        rev["parentid"].alias("parent_id"),
        whole_seconds(rev["timestamp"]).alias("ts"),
        rev["sha1"].alias("sha1"),
        F.coalesce(F.col("is_redirect"), F.lit(False)).alias("is_redirect"),
        rev["text"].alias("revision_text"),
        F.col("title"),
    )


def single_clean_revision() -> Column:
    """True for a raw page with exactly one revision whose page and
    revision values all convert: the pages that flatten. Only the tested
    fields are read, never the revision text."""
    rev = F.get(F.col("revision"), 0)
    failed = (
        to_long(F.col("id"))[1]
        | to_bool(F.col("is_redirect"))[1]
        | to_long(rev["id"])[1]
        | to_long(rev["parentid"])[1]
        | to_timestamp_utc(rev["timestamp"])[1]
    )
    return (revision_count() == 1) & ~failed


def flat_pages(raw: DataFrame) -> DataFrame:
    """Raw pages to flat pages: convert, keep single clean revisions, flatten.

    The same rows as ``flatten(coerce(raw))``, but since only pages with
    one revision are kept, just that revision's fields are converted, with
    no function over the whole revision array. Checks then read only the
    fields they test, so a scan feeding key checks can skip revision text.
    """
    extra = _extra(raw, RAW_PAGE_COLUMNS)
    rev = F.get(F.col("revision"), 0)
    page_id = to_long(F.col("id"))[0]
    flag = to_bool(F.col("is_redirect"))[0]
    revision_id = to_long(rev["id"])[0]
    parent_id = to_long(rev["parentid"])[0]
    ts = to_timestamp_utc(rev["timestamp"])[0]
    return (
        well_formed(raw)
        .where(single_clean_revision())
        .select(
            *extra,
            page_id.alias("page_id"),
            revision_id.alias("revision_id"),
            parent_id.alias("parent_id"),
            whole_seconds(ts).alias("ts"),
            rev["sha1"].alias("sha1"),
            F.coalesce(flag, F.lit(False)).alias("is_redirect"),
            rev["text"].alias("revision_text"),
            F.col("title"),
        )
    )


def page_count_columns(raw: DataFrame) -> list[Column]:
    """Aggregate expressions counting seen, kept, dropped and corrupt pages."""
    corrupt = F.col("_corrupt_record").isNotNull()
    n = revision_count()
    return [
        F.count_if(~corrupt).alias("seen"),
        F.count_if(~corrupt & (n == 1)).alias("kept"),
        F.count_if(~corrupt & (n == 0)).alias("no_revision"),
        F.count_if(~corrupt & (n >= 2)).alias("multiple_revisions"),
        F.count_if(corrupt).alias("corrupt"),
    ]


def page_counts(raw: DataFrame) -> DataFrame:
    """One row: pages seen, kept, dropped by reason, and corrupt pages."""
    return raw.agg(*page_count_columns(raw))


def flat_columns(df: DataFrame) -> DataFrame:
    """Only the eight flat columns, in staging order."""
    return df.select(*FLAT_COLUMNS)
