"""Convert jobs: dumps and raw pages to flat pages, stages and block files.

Each job takes a Spark session and the folder of input tables. Dumps come
as ``dump_pages`` (dump text split after each ``</page>``), parsed pages as
``raw_pages`` and block files as ``zwi_files`` (path, time, length, bytes).
Whole jobs that write several outputs parse once, materialise the parsed
pages in the shared folder, and derive every output from that copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiload.functions.convert import file_name, leading_number, to_long, unescaped, utf8_length
from wikiload.operators import blocks, chunks, conform, history, links, pages, stats
from wikiload.plans import mirror
from wikiload.schemas import FLAT_COLUMNS, RAW_PAGE_COLUMNS
from wikiload.session import cut_lineage, read_table, run_dir, write_and_read
from wikiload.sources import dump, stage, zwi

# --- raw pages ---------------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_pages")


def coerce_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw page text converted to declared types with an error list."""
    return pages.coerce(_raw(spark, tables_dir))


def coercion_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value that fails conversion, with field and position."""
    return pages.coercion_errors(_raw(spark, tables_dir))


def single_revision_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with exactly one revision, values untouched."""
    return pages.single_revision(_raw(spark, tables_dir))


def skipped_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages dropped for having no or several revisions."""
    return pages.skipped_pages(_raw(spark, tables_dir))


def flatten_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight flat columns of every cleanly converted single-revision page."""
    return pages.flat_pages(_raw(spark, tables_dir))


def redirect_flag(spark: SparkSession, tables_dir: str, detect_tag: bool = False) -> DataFrame:
    """A non-null redirect flag per page."""
    return pages.with_redirect_flag(_raw(spark, tables_dir), detect_tag)


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages seen, kept, dropped by reason and corrupt, in one row."""
    return pages.page_counts(_raw(spark, tables_dir))


def block_assignment(spark: SparkSession, tables_dir: str, size: int = 5000) -> DataFrame:
    """Row numbers in page_id order and the block file each row goes to."""
    numbered = blocks.assign_blocks(pages.flat_pages(_raw(spark, tables_dir)).select("page_id", "revision_id"), size)
    return numbered.select("page_id", "revision_id", "n", "file_no")


def stage_roundtrip(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Flat pages written to the Parquet stage and read back."""
    folder = stage_dir or f"{run_dir(spark, 'stage-roundtrip')}/stage"
    stage.write_stage(pages.flat_pages(_raw(spark, tables_dir)), folder)
    return stage.read_stage(spark, folder)


def conform_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat pages that fit the target, typed as the target."""
    return conform.conform(pages.flat_pages(_raw(spark, tables_dir)))


def conform_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat pages the target would refuse, with the first failing rule."""
    return conform.conform_rejects(pages.flat_pages(_raw(spark, tables_dir)))


# --- dumps -------------------------------------------------------------------


def _dump_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pages of every dump, tagged with ``dump`` and ``seq``."""
    return dump.scan_fragments(read_table(spark, tables_dir, "dump_pages"))


def _report_pages(raw: DataFrame, folder: str) -> None:
    """Write what a conversion leaves out: corrupt pages, values that do not
    convert, and pages without exactly one revision."""
    raw.where(F.col("_corrupt_record").isNotNull()).select("dump", "seq", F.col("_corrupt_record").alias("raw")).write.parquet(f"{folder}/corrupt")
    pages.coercion_errors(raw).write.parquet(f"{folder}/conversion_errors")
    pages.skipped_pages(raw).write.parquet(f"{folder}/skipped")


def dump_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump text parsed into pages with nested revisions, scalars as text."""
    return _dump_pages(spark, tables_dir).select(*RAW_PAGE_COLUMNS)


def corrupt_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of each dump that are not well-formed XML, with their raw text."""
    raw = _dump_pages(spark, tables_dir)
    return raw.where(F.col("_corrupt_record").isNotNull()).select("dump", "seq", F.col("_corrupt_record").alias("raw"))


def dump_flat_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat pages of every dump, tagged with ``dump`` and ``seq``."""
    return pages.flat_pages(_dump_pages(spark, tables_dir))


def dump_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump: pages, corrupt, kept, skipped, kept id range, truncation."""
    # One scan of the dump text: every fragment is checked for the closing
    # root tag, and fragments holding a page are parsed in the same pass.
    fragments = read_table(spark, tables_dir, "dump_pages").select(
        "dump", "seq", "xml", history.closes_dump(F.col("xml")).alias("_closes")
    )
    texts = dump.fragment_page_texts(fragments, carry=["_closes"], keep_unpaged=True)
    raw = dump.parse_pages(texts, carry=["_closes", "has_page"])
    is_page = F.col("has_page")
    corrupt = is_page & F.col("_corrupt_record").isNotNull()
    well_formed = is_page & F.col("_corrupt_record").isNull()
    kept = well_formed & pages.single_clean_revision()
    page_id = to_long(F.col("id"))[0]
    return raw.groupBy("dump").agg(
        F.count_if(is_page).alias("pages"),
        F.count_if(corrupt).alias("corrupt"),
        F.count_if(kept).alias("kept"),
        F.count_if(well_formed & (pages.revision_count() != 1)).alias("skipped"),
        F.min(F.when(kept, page_id)).alias("min_page_id"),
        F.max(F.when(kept, page_id)).alias("max_page_id"),
        (~F.max("_closes")).alias("truncated"),
    )


def convert_dump_to_stage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole convert job: dumps to the Parquet stage.

    Writes the ``stage`` under ``out_dir`` (a fresh folder by default), at
    most 5000 rows per file; a second run replaces it. Each run's reports go
    to a ``run-`` folder of their own beside it: ``corrupt``
    (malformed and cut-off pages with their dump), ``conversion_errors``
    (field and value of every bad value), ``skipped`` (pages without exactly
    one revision) and ``counts`` (pages seen, kept, skipped, corrupt).
    Returns the staged rows.
    The dumps are parsed once into ``parsed``; every output reads that copy
    and only the columns it needs.
    """
    out = out_dir or run_dir(spark, "convert-dump-to-stage")
    reports = f"{out}/run-{uuid.uuid4().hex[:12]}"
    raw = write_and_read(_dump_pages(spark, tables_dir), f"{reports}/parsed")
    _report_pages(raw, reports)
    pages.page_counts(raw).write.parquet(f"{reports}/counts")
    stage.write_stage(pages.flat_pages(raw), f"{out}/stage")
    return stage.read_stage(spark, f"{out}/stage")


def dump_namespace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, kept pages and kept text size per dump and namespace."""
    raw = dump.scan_fragments(read_table(spark, tables_dir, "dump_pages"), extra_fields=("ns",))
    return stats.namespace_summary(pages.coerce(raw))


def stage_size_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage bytes per million pages, measured by staging the dumps.

    The kept pages are written once as the Parquet stage and once as
    ``.zwi`` files under ``out_dir`` (a fresh folder by default), and the
    written files are measured. One row per format: ``parquet``, ``zwi``,
    and ``text`` (UTF-8 bytes of revision text and title, the uncompressed
    payload; no files). Columns: format, files, pages, bytes and
    bytes_per_million_pages, to size a stage before converting a whole dump.
    """
    out = out_dir or run_dir(spark, "stage-size-forecast")
    flat = write_and_read(dump_flat_pages(spark, tables_dir).select(*FLAT_COLUMNS), f"{out}/flat")
    staged = stage.write_stage(flat, f"{out}/stage")
    parquet_files = zwi.read_files(spark, staged, "*.parquet").select("length")
    # Row count from the Parquet footers: one number, no data scan.
    staged_rows = spark.read.parquet(staged).count()
    parquet = parquet_files.agg(
        F.lit("parquet").alias("format"),
        F.count(F.lit(1)).alias("files"),
        F.lit(staged_rows).cast("bigint").alias("pages"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    manifest = zwi.write_zwi(flat, f"{out}/zwi")
    block_files = manifest.agg(
        F.lit("zwi").alias("format"),
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    payload = F.coalesce(utf8_length(F.col("revision_text")), F.lit(0)) + F.coalesce(utf8_length(F.col("title")), F.lit(0))
    text = flat.agg(
        F.lit("text").alias("format"),
        F.lit(None).cast("bigint").alias("files"),
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(payload), F.lit(0)).cast("bigint").alias("bytes"),
    )
    sizes = parquet.unionByName(block_files).unionByName(text)
    per_million = F.when(F.col("pages") > 0, F.col("bytes") * F.lit(1_000_000.0) / F.col("pages"))
    return sizes.select("format", "files", "pages", "bytes", per_million.alias("bytes_per_million_pages"))


def duplicate_pages_across_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page ids whose kept rows repeat within or across dumps."""
    return stats.duplicate_pages(dump_flat_pages(spark, tables_dir))


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles carried by more than one page id among kept pages."""
    return stats.title_collisions(dump_flat_pages(spark, tables_dir))


def text_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text size totals per dump in code points and UTF-8 bytes."""
    return stats.text_size_stats(dump_flat_pages(spark, tables_dir))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct titles per dump and over all dumps."""
    return stats.approx_distinct_titles(dump_flat_pages(spark, tables_dir))


def convert_dump_to_zwi(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole convert job writing numbered ``.zwi`` block files instead of
    Parquet, for loaders that read that format. Rows that cannot be encoded
    go to ``refused``; corrupt
    pages, conversion errors and skipped pages are quarantined as in
    :func:`convert_dump_to_stage`. Returns one row per file written.
    """
    out = out_dir or run_dir(spark, "convert-dump-to-zwi")
    raw = write_and_read(_dump_pages(spark, tables_dir), f"{out}/parsed")
    _report_pages(raw, out)
    flat = pages.flat_pages(raw)
    zwi.unencodable(flat).write.parquet(f"{out}/refused")
    manifest = zwi.write_zwi(flat.select(*FLAT_COLUMNS), f"{out}/zwi")
    return manifest.select("file_no", "file_name", "pages")


def convert_dump_file(spark: SparkSession, dump_file: str, out_dir: str, pages_per_file: int = zwi.PAGES_PER_FILE) -> DataFrame:
    """One dump file (usually ``.xml.bz2``) to numbered ``.zwi`` block files.

    Pages are numbered from 1 in the order of the dump. ``out_dir`` may hold an
    earlier conversion, even of a longer dump: readers then see only the new
    files (``zwi.read_zwi``). Each run's reports go to its own ``run-`` folder:
    ``corrupt``, ``conversion_errors``, ``skipped`` and ``refused`` (pages that
    cannot be encoded). Returns the pages read back from the files, with
    ``dump``, ``file_no`` and their number ``n``.
    """
    return convert_dump_files(spark, {dump_file: out_dir}, out_dir, pages_per_file)


def convert_dump_files(spark: SparkSession, folders: dict[str, str], reports_dir: str, pages_per_file: int = zwi.PAGES_PER_FILE) -> DataFrame:
    """:func:`convert_dump_file` for many dump files in one pass.

    ``folders`` has the output folder of each dump file; no two files may have
    one name. The reports of all dumps go to a ``run-`` folder in ``reports_dir``.
    """
    outputs = {file.rstrip("/").rsplit("/", 1)[-1]: folder for file, folder in folders.items()}
    if len({folder.rstrip("/") for folder in outputs.values()}) < len(folders):
        raise ValueError("dump files need different names and output folders")
    reports = f"{reports_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    read = dump.read_dump(spark, list(folders))
    raw = write_and_read(read.withColumn("dump", unescaped(F.col("dump"))), f"{reports}/parsed")
    _report_pages(raw, reports)
    flat = pages.flat_pages(raw)
    zwi.unencodable(flat).write.parquet(f"{reports}/refused")
    written = zwi.write_zwi_folders(flat, outputs, pages_per_file)
    versions = spark.createDataFrame([(name, version.rsplit("/", 1)[-1]) for name, version in written.items()], "dump string, version string")
    n = (F.col("file_no").cast("long") - 1) * pages_per_file + F.col("place")
    back = zwi.scanned(zwi.read_files(spark, list(written.values()), "*.zwi"))
    back = back.withColumn("version", F.regexp_extract("path", "([^/]*)/[^/]*$", 1)).join(F.broadcast(versions), "version")
    return back.select("dump", "file_no", n.alias("n"), *FLAT_COLUMNS)


def _series(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Parsed pages and the snapshots of successive dumps, both kept in ``out``
    with the reports; the snapshots name the dumps that are not used."""
    fragments = read_table(spark, tables_dir, "dump_series")
    snapshots = write_and_read(history.dump_snapshots(fragments), f"{out}/snapshots")
    raw = write_and_read(dump.scan_fragments(fragments), f"{out}/parsed")
    _report_pages(raw, out)
    return raw, snapshots


def page_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated history of every page over successive dumps of its wiki."""
    out = out_dir or run_dir(spark, "page-history")
    raw, snapshots = _series(spark, tables_dir, out)
    return write_and_read(history.page_history(pages.flat_pages(raw), snapshots), f"{out}/history")


def store_page_texts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, reach: int = chunks.REACH) -> DataFrame:
    """Texts of all page versions, stored in chunks and read back.

    The dates are added one after another to ``<out>/texts``, and
    ``<out>/saved`` tells how many bytes that saved for each wiki and date.
    """
    out = out_dir or run_dir(spark, "store-page-texts")
    versions = page_history(spark, tables_dir, f"{out}/pages")
    for row in versions.select("valid_from").distinct().orderBy("valid_from").collect():  # a row for each dump date
        chunks.add_versions(versions.where(F.col("valid_from") == row["valid_from"]), f"{out}/texts", reach)
    stored = write_and_read(chunks.read_versions(spark, f"{out}/texts"), f"{out}/rebuilt")
    chunks.bytes_saved(stored).write.parquet(f"{out}/saved")
    return stored


def mirror_dumps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A target table per wiki, brought from dump to dump; what each dump changed.

    The tables are in ``<out>/tables`` (see ``mirror.read_tables``); a later call
    with the same ``out_dir`` applies only newer dumps. Each call's reports have a
    ``run-`` folder: incomplete ``snapshots`` and pages that don't fit (``rejected``).
    """
    out = out_dir or run_dir(spark, "mirror-dumps")
    reports = f"{out}/run-{uuid.uuid4().hex[:12]}"
    raw, snapshots = _series(spark, tables_dir, reports)
    flat = pages.flat_pages(raw)
    conform.conform_rejects(flat).write.parquet(f"{reports}/rejected")
    return mirror.mirror(flat, snapshots, f"{out}/tables")


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article each redirect of a wiki's newest dumps finally leads to."""
    raw, snapshots = _series(spark, tables_dir, run_dir(spark, "resolve-redirects"))
    tagged = raw.withColumns({"is_tagged": F.col("redirect").isNotNull(), "leads_to": F.col("redirect._title")})
    newest = history.newest_pages(pages.flat_pages(tagged), snapshots)
    return history.resolve_redirects(cut_lineage(newest))


def _linked_pages(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Pages of the newest dumps with their links, and the link table, both kept in ``out``."""
    raw, snapshots = _series(spark, tables_dir, out)
    flat = pages.flat_pages(raw.withColumns({"is_tagged": F.col("redirect").isNotNull(), "leads_to": F.col("redirect._title")}))
    newest = history.last_per_snapshot(
        flat, snapshots.where(F.col("next_date").isNull()), F.struct("title", "is_tagged", "leads_to", links.link_titles(F.col("revision_text")).alias("links"))
    )
    linked = write_and_read(newest.select("wiki", "page_id", "value.*"), f"{out}/linked-pages")
    redirects = history.resolve_redirects(linked.drop("links"))
    return linked, write_and_read(links.page_links(linked, redirects), f"{out}/links")


def extract_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Links of a wiki's articles as a table, each with the article it leads to.

    Written to ``<out>/links``; ``<out>/snapshots`` names the incomplete dumps
    that were not used.
    """
    return _linked_pages(spark, tables_dir, out_dir or run_dir(spark, "extract-links"))[1]


def article_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of a wiki's newest dumps, ranked by the links between them."""
    return links.article_rank(*_linked_pages(spark, tables_dir, run_dir(spark, "article-rank")))


def stage_to_zwi(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the Parquet stage made from the dumps as ``.zwi`` files."""
    out = out_dir or run_dir(spark, "stage-to-zwi")
    staged = convert_dump_to_stage(spark, tables_dir, f"{out}/convert")
    zwi.unencodable(staged).write.parquet(f"{out}/refused")
    return zwi.write_zwi(staged, f"{out}/zwi").select("file_no", "file_name", "pages")


# --- block files -------------------------------------------------------------


def _zwi_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zwi_files")


def zwi_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records of every valid block file; rejected files are reported to
    ``<out>/rejected`` with their reason."""
    out = out_dir or run_dir(spark, "zwi-scan")
    scan = zwi.scan_files(_zwi_files(spark, tables_dir), f"{out}/scanned")
    scan.rejected.write.parquet(f"{out}/rejected")
    return scan.records


def zwi_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framing status of every block file."""
    return zwi.check_files(_zwi_files(spark, tables_dir))


def pages_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per valid block file."""
    checked = zwi.check_files(_zwi_files(spark, tables_dir)).where(F.col("status") == "ok")
    return checked.select("path", leading_number(file_name(F.col("path"))).alias("file_no"), F.col("records").alias("pages"))


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: block file count and number range (contents not read)."""
    return blocks.file_inventory(_zwi_files(spark, tables_dir).select("path"))


def zwi_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers missing from each folder's block file sequence."""
    return blocks.sequence_gaps(_zwi_files(spark, tables_dir).select("path"))


def stale_stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block files left from an earlier, longer run."""
    return blocks.stale_files(_zwi_files(spark, tables_dir).select("path", "modification_time"))


def zwi_to_stage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Block files converted into the Parquet stage; rejected files reported."""
    out = out_dir or run_dir(spark, "zwi-to-stage")
    reports = f"{out}/run-{uuid.uuid4().hex[:12]}"
    scan = zwi.scan_files(_zwi_files(spark, tables_dir), f"{reports}/scanned")
    scan.rejected.write.parquet(f"{reports}/rejected")
    stage.write_stage(scan.records, f"{out}/stage")
    return stage.read_stage(spark, f"{out}/stage")


def zwi_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded block records written again as numbered ``.zwi`` files."""
    out = out_dir or run_dir(spark, "zwi-export")
    rows = zwi.decode_files(_zwi_files(spark, tables_dir)).select(*FLAT_COLUMNS)
    zwi.unencodable(rows).write.parquet(f"{out}/refused")
    return zwi.write_zwi(rows, f"{out}/zwi")


def text_size_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of decoded text size in bytes."""
    return stats.text_size_quantiles(zwi.decode_files(_zwi_files(spark, tables_dir)))


# --- checks against the target -----------------------------------------------


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of decoded block records that repeat or already exist in the target."""
    rows = zwi.decode_files(_zwi_files(spark, tables_dir))
    return conform.key_conflicts(rows, read_table(spark, tables_dir, "wiki_target"))


def target_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows missing from, or differing in, the target."""
    rows = conform.conform(zwi.decode_files(_zwi_files(spark, tables_dir)).select(*FLAT_COLUMNS))
    expected = conform.single_ids(rows)
    return conform.target_reconcile(expected, read_table(spark, tables_dir, "wiki_target"))
