"""Jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each function takes ``(spark, tables_dir)`` and returns one row per document
or page, for the whole table.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiload.llm import decontaminate, exact, language, mixing, neardup, parity_join, suffix_tree, token_counts, toxicity, treap_search, url_filter, warc
from wikiload.session import read_table, run_dir

#: Columns of ``labels`` in the order in which the chain predicts them.
CATEGORIES = ["quality", "toxic"]
#: On labels left out of the fit this found 97 in 100 toxic texts and no clean one.
TOXIC_FROM = 0.3
MIX_SHARE, MIX_MOST = 1.5, 2.0
REVISIT_BYTES = 1000
SITES = [
    url_filter.site_rule("net/", url_filter.BLOCK),
    url_filter.site_rule("example.net/en/", url_filter.ALLOW),
    url_filter.site_rule("example.com/de/", url_filter.BLOCK),
    url_filter.site_rule("org/fr/", url_filter.ALLOW),
]


def _held_out(parts: int) -> Column:
    """One in ``parts`` documents, by id; a document without id is not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def cycle_weights(sources: list) -> list[int]:
    """Weights 3, 1, 2 and again, in the order of the sources."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts but for white space, and which of them stays."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three in four of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~_held_out(4)))
    found = docs.select("doc_id", _held_out(4).alias("held_out"), language.predict(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document, learned from six in seven of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = suffix_tree.fit(docs.where(~_held_out(7)))
    scores = suffix_tree.score(model, docs)
    return scores.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of each labelled category for every document, and whether it is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), CATEGORIES)
    scored = docs.select("doc_id", toxicity.score(chain, F.col("text")).alias("p"))
    chances = [F.col("p")[i].alias(f"{c}_score") for i, c in enumerate(CATEGORIES)]
    return scored.select("doc_id", *chances).withColumn("toxic", F.col("toxic_score") >= TOXIC_FROM)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document also stand in benchmark items, and in which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    matched = decontaminate.with_matches(docs, read_table(spark, tables_dir, "benchmark"), "match").drop("text")
    items = F.array_join(F.array_sort("match.items"), ",")
    counted = matched.select("doc_id", F.col("match.words").alias("n_words"), decontaminate.hit_words("match.spans").alias("n_hit"), F.size("match.items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "match.longest")
    return counted.withColumn("contaminated", F.col("n_hit") > 0)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    drawn = mixing.with_draws(docs, "mix", cycle_weights, MIX_SHARE, MIX_MOST)
    size = mixing.word_count(F.col("text"))
    drawn = drawn.select("doc_id", size.alias("size"), "mix")
    return drawn.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.size("mix.draws")).alias("taken"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return neardup.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram tokenizer.

    ``model_file`` is a SentencePiece model; by default ``piece_bpe_32k.model``
    in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    pieces, byte_fallback = token_counts.ranked_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counted = token_counts.count_tokens(token_counts.UnigramCounter(pieces, byte_fallback), F.col("text"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", counted.alias("c"))
    return docs.select("doc_id", F.col("c.tokens").alias("n_tokens"), F.col("c.score").alias("log_probability"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it reads back from WARC archives written by this job."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", payload.alias("payload"))
    marked = warc.with_revisits(pages, F.col("payload"), "page_id", REVISIT_BYTES, "seen")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    original = F.when(F.col("seen.original").isNotNull(), name("seen.original"))
    records = marked.select(name("page_id").alias("record_id"), F.col("url").alias("target_uri"), original.alias("refers_to"), "payload")
    manifest = warc.write_archives(records, run_dir(spark, "warc"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), warc.train_dictionary(pages, "payload"))
    page = lambda c: F.expr(f"try_cast(substring({c}, {len('urn:page:') + 1}) as bigint)")
    return warc.read_archives(manifest).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "target_uri", "fault")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's url is allowed: by site rules first, then by unwanted terms."""
    rules = [*SITES, *map(url_filter.term_rule, url_filter.UNWANTED), *map(url_filter.label_rule, url_filter.SERVICES)]
    pages = url_filter.with_verdicts(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules, "judged")
    of_site = F.col("judged.rule").isin([r.name for r in SITES])
    verdict = F.coalesce("judged.verdict", F.lit(url_filter.ALLOW))
    return pages.select("page_id", "judged.host", "judged.path", F.when(of_site, F.col("judged.rule")).alias("rule"), verdict.alias("verdict"), F.when(~of_site, F.col("judged.rule")).alias("term"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit the words of each benchmark item best."""
    return treap_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return parity_join.similar_texts(read_table(spark, tables_dir, "documents"))
