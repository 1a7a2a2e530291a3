"""Links between the pages of a wiki, and the rank that they give to articles.

Pages come as in ``history.newest_pages``, with ``links``: the titles of all
links in a page's text, repeats included (see :func:`link_titles`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiload.session import cut_lineage

#: Share of a reader's steps that follow a link; the others go to any article.
FOLLOWED = 0.85
#: Ranking stops when no article gains more than this share of its rank in a step.
LEAST_GAIN = 5e-5
#: Steps between two written states.
STEPS = 6


def normal_title(title: Column) -> Column:
    """Titles as they compare: ``_`` is a space, no spaces around it, first letter in upper case."""
    plain = F.trim(F.translate(title, "_", " "))
    return F.concat(F.upper(F.substring(plain, 1, 1)), F.substr(plain, F.lit(2)))


def link_titles(text: Column) -> Column:
    """Titles of all ``[[links]]`` in a text, without label and section; empty ones are left out."""
    inside = F.regexp_extract_all(text, F.lit(r"\[\[([^\[\]]*)\]\]"), F.lit(1))
    titles = F.transform(inside, lambda link: normal_title(F.substring_index(F.substring_index(link, "|", 1), "#", 1)))
    return F.filter(F.coalesce(titles, F.array().cast("array<string>")), lambda title: title != "")


def page_links(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """One row per article and title it links to.

    ``redirects`` is the result of ``history.resolve_redirects``. ``links`` is
    the number of links; ``status`` is ``article``, ``redirect`` or
    ``missing``, by the page that has the title (of several, the one with the
    lowest ``page_id``). ``target_id`` is the article that the link leads to,
    null for missing titles and for broken or circular redirects.
    """
    titles = pages.where(F.col("title").isNotNull()).groupBy("wiki", normal_title(F.col("title")).alias("link_title"))
    titles = titles.agg(F.min(F.struct("page_id", "is_tagged")).alias("found"))
    targets = titles.select("wiki", "link_title", "found.*").join(redirects.select("wiki", "page_id", "final_id").hint("merge"), ["wiki", "page_id"], "left")
    target = F.when(F.col("is_tagged"), F.col("final_id")).otherwise(F.col("page_id"))
    targets = targets.select("wiki", "link_title", "is_tagged", target.alias("target_id"))
    linked = pages.where("not is_tagged").select("wiki", "page_id", F.explode("links").alias("link_title"))
    linked = linked.groupBy("wiki", "page_id", "link_title").agg(F.count("*").alias("links"))
    status = F.when(F.col("is_tagged").isNull(), "missing").when(F.col("is_tagged"), "redirect").otherwise("article")
    return linked.join(targets.hint("merge"), ["wiki", "link_title"], "left").select("wiki", "page_id", "link_title", "links", status.alias("status"), "target_id")


def article_rank(pages: DataFrame, links: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Rank of every article by the links of :func:`page_links`.

    The rank is the chance to meet a reader who follows a random link with a
    chance of 0.85 and else, or where there is none, goes to any article of the
    wiki. Links to the article itself don't count, and several from one article
    count once. Ranks of a wiki sum up to 1.

    Articles and links are merged in every step and not broadcast, as the driver
    would else collect them again each time.

    Each step passes on what came in with the last one. Readers at articles
    without links spread evenly, as all others do at the beginning, so they are
    left out until the end and only scale the result.
    """
    articles = pages.where("not is_tagged").select("wiki", "page_id", "title")
    edges = links.where("target_id is not null and target_id != page_id").select("wiki", "page_id", "target_id").distinct()
    out = edges.groupBy("wiki", "page_id").agg(F.count("*").alias("links_out"))
    edges = cut_lineage(edges.join(out.hint("merge"), ["wiki", "page_id"]))
    sizes = articles.groupBy("wiki").agg((1 / F.count("*")).alias("gain"))
    state = cut_lineage(articles.join(sizes, "wiki").select("wiki", "page_id", F.col("gain").alias("rank"), "gain"))
    while (state.agg(F.max(F.col("gain") / F.col("rank"))).first()[0] or 0) > least_gain:
        for _ in range(STEPS):
            passed = state.where("gain > 0").join(edges.hint("merge"), ["wiki", "page_id"])
            passed = passed.select("wiki", F.col("target_id").alias("page_id"), F.lit(0.0).alias("rank"), (FOLLOWED * F.col("gain") / F.col("links_out")).alias("gain"))
            state = state.withColumn("gain", F.lit(0.0)).unionByName(passed).groupBy("wiki", "page_id")
            state = state.agg((F.sum("rank") + F.sum("gain")).alias("rank"), F.sum("gain").alias("gain"))
        state = cut_lineage(state)
    totals = state.groupBy("wiki").agg(F.sum("rank").alias("total"))
    incoming = edges.groupBy("wiki", F.col("target_id").alias("page_id")).agg(F.count("*").alias("links_in"))
    ranked = articles.join(state.hint("merge"), ["wiki", "page_id"]).join(totals, "wiki")
    for count in (incoming, out):
        ranked = ranked.join(count.hint("merge"), ["wiki", "page_id"], "left")
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("links_in", "links_out"))
    return ranked.select("wiki", "page_id", "title", *counts, (F.col("rank") / F.col("total")).alias("rank"))
