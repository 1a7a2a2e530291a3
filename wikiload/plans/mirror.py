"""Keep a target table per wiki equal to its newest dump.

The tables are kept in one folder. A file holds pages of one wiki and one range
of ids, and a manifest names the current files. A newer dump is compared with a
table by digests; only ranges with a changed page are written anew. The manifest
is written last and in one step, with the numbers of changes, so a dump is applied
wholly or not at all, and a job that was stopped goes on with the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiload.operators import conform, history
from wikiload.schemas import FLAT_COLUMNS, TARGET_PAGE
from wikiload.session import write_and_read
from wikiload.sources import stage

#: Consecutive ids whose pages share files.
IDS_PER_RANGE = 100_000
COUNTS = "dump_date date, inserted long, updated long, deleted long, unchanged long, rows long, text_bytes long"
#: Rows name a current file, or tell what the dump in ``place`` changed.
MANIFEST = f"wiki string, id_range long, path string, place int, counts struct<{COUNTS.replace(' ', ': ').replace(',:', ',')}>"
STORED = f"wiki string, digest string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TARGET_PAGE.fields)}"


def _digest() -> Column:
    """Equal for rows that are equal in the target; text is compared exactly."""
    columns = [F.coalesce(c, F.lit(False)).alias(c) if c == "is_redirect" else F.col(c) for c in FLAT_COLUMNS]
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256).alias("digest")


def snapshot_pages(flat: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Digest, text size and place (``at``) of every page that fits the target, per wiki and complete snapshot."""
    size = F.coalesce(F.octet_length("revision_text"), F.lit(0)).cast("long")
    value = F.struct(F.coalesce(conform.conforms(), F.lit(True)).alias("fits"), _digest(), size.alias("bytes"))
    return history.last_per_snapshot(flat, snapshots, value).where("value.fits").select("wiki", "page_id", "place", "date", "at", "value.digest", "value.bytes")


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    found = stage.versions(spark, f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest/{found[-1]}") if found else spark.createDataFrame([], MANIFEST)


def read_tables(spark: SparkSession, folder: str, wiki: str | None = None) -> DataFrame:
    """The target table of one wiki, or of all with their name in ``wiki``."""
    files = _manifest(spark, folder).where("path is not null")
    files = files if wiki is None else files.where(F.col("wiki") == wiki)
    paths = [row["path"] for row in files.select("path").collect()]
    reader = spark.read.schema(STORED).option("recursiveFileLookup", "true")
    return reader.parquet(*paths) if paths else spark.createDataFrame([], STORED)


def mirror(flat: DataFrame, snapshots: DataFrame, folder: str, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Apply every complete snapshot that the tables in ``folder`` lack, by date.

    ``flat`` are flat pages with ``dump`` and ``seq``, ``snapshots`` those of
    ``history.dump_snapshots``. All wikis take their next snapshot in one step.
    Returns a row for each wiki and snapshot with the numbers of pages that were
    inserted, updated, deleted and left unchanged, and the table's size after it.
    """
    spark = flat.sparkSession
    work = stage.new_version(f"{folder}/work")
    pages = write_and_read(snapshot_pages(flat, snapshots), f"{work}/pages")
    due = snapshots.where("place is not null").select("wiki", "place", F.col("date").alias("dump_date")).distinct()
    applied = _manifest(spark, folder).where("place is not null").select("wiki", "place")
    places = due.join(applied, ["wiki", "place"], "left_anti").select("place").distinct().orderBy("place").collect()
    for (place,) in places:  # as many as a wiki has dumps
        _apply(flat, pages.where(F.col("place") == place), due.where(F.col("place") == place), place, folder, f"{work}/{place}", ids_per_range)
    return _manifest(spark, folder).where("place is not null").select("wiki", "counts.*")


def _apply(flat: DataFrame, pages: DataFrame, due: DataFrame, place: int, folder: str, work: str, ids_per_range: int) -> None:
    spark = flat.sparkSession
    manifest = _manifest(spark, folder)
    due = due.join(manifest.where(F.col("place") == place).select("wiki"), "wiki", "left_anti")
    old = read_tables(spark, folder).select("wiki", F.col("page_id").cast("long").alias("page_id"), F.col("digest").alias("old"))
    both = old.join(pages.select("wiki", "page_id", "digest", "bytes", "at"), ["wiki", "page_id"], "full").join(due.select("wiki"), "wiki", "left_semi")
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("digest").isNull(), "deleted").when(F.col("old") != F.col("digest"), "updated").otherwise("unchanged")
    id_range = F.floor(F.col("page_id") / ids_per_range).alias("id_range")
    compared = write_and_read(both.select("wiki", id_range, "at", "bytes", change.alias("change")), f"{work}/compared")

    changed = compared.where("change != 'unchanged'").select("wiki", "id_range").distinct()
    wanted = compared.where("at is not null").join(changed, ["wiki", "id_range"]).select("wiki", "id_range", "at.dump", "at.seq")
    rows = flat.join(wanted, ["dump", "seq"])
    typed = conform.to_target(rows.select("wiki", "id_range", _digest(), *FLAT_COLUMNS), keep=("wiki", "id_range", "digest"))
    typed = typed.withColumns({"_wiki": F.col("wiki"), "_range": F.col("id_range")}).drop("id_range")
    typed.hint("rebalance", F.col("_wiki"), F.col("_range")).write.partitionBy("_wiki", "_range").parquet(f"{work}/files")
    written = spark.read.schema(f"{STORED}, _wiki string, _range long").parquet(f"{work}/files")
    files = written.select("wiki", F.col("_range").alias("id_range"), F.col("_metadata.file_path").alias("path")).distinct()

    number = lambda name: F.count_if(F.col("change") == name).alias(name)
    counts = compared.groupBy("wiki").agg(*map(number, ("inserted", "updated", "deleted", "unchanged")), F.count("at").alias("rows"), F.sum("bytes").alias("text_bytes"))
    names = [part.split()[0] for part in COUNTS.split(", ")]
    filled = F.struct("dump_date", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names[1:])).alias("counts")
    told = due.join(counts, "wiki", "left").select("wiki", F.lit(place).alias("place"), filled)
    kept = manifest.join(changed, ["wiki", "id_range"], "left_anti").select(*manifest.columns)
    new = kept.unionByName(files, allowMissingColumns=True).unionByName(told, allowMissingColumns=True)
    new.write.parquet(stage.new_version(f"{folder}/manifest"))
