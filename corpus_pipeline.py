"""Prepare a corpus for training in five stages.

Toxic documents go first, then exact copies, near copies and documents that
hold benchmark passages; the rest is mixed by source. Each stage gets the
stored result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiload.llm import decontaminate, exact, mixing, neardup, queries, toxicity
from wikiload.session import read_table, run_dir, write_and_read


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> DataFrame:
    """Texts under an id that is unique even if rows repeat: the id and the place in the stored table."""
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(place.alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose id from :func:`_numbered` is in ``dropped``."""
    at = _free_name(docs, "at")
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    gone = dropped.select(F.struct("doc_id.file", "doc_id.row").alias(at))
    return docs.select("*", place.alias(at)).join(gone, at, "left_anti").select(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is below the limit; those without text stay."""
    chain = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), queries.CATEGORIES)
    chance = toxicity.score(chain, F.col("text"))[queries.CATEGORIES.index("toxic")]
    return docs.where(chance < queries.TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts; texts without words are one group."""
    return _without(docs, exact.exact_duplicates(_numbered(docs)).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return _without(docs, neardup.near_duplicates(_numbered(docs)).where("not kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    match = _free_name(docs, "match")
    matched = decontaminate.with_matches(docs, read_table(spark, tables_dir, "benchmark"), match)
    return matched.where(F.size(f"{match}.spans") == 0).drop(match)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents mixed by source: a row for each time one is taken, with its output shard."""
    mix = _free_name(docs, "mix")
    return mixing.mixture(mixing.with_draws(docs, mix, queries.cycle_weights, queries.MIX_SHARE, queries.MIX_MOST), mix)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written to the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
