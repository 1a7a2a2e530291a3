from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from wikiload.plans import convert

#: Made-up pages: wiki, id, title, redirect target (None: an article), text.
PAGES = [
    ("a", 1, "Alpha", None, "[[beta]] [[Beta|label]] [[gamma ray#Part|x]] [[Missing]] [[alpha]] [[]] [[ |x]] [[a[b]]"),
    ("a", 2, "Beta", None, "[[Old_alpha]] [[Gamma_ray]] [[[Alpha]]]"),
    ("a", 3, "Gamma ray", None, None),
    ("a", 4, "Old alpha", "Older", ""),
    ("a", 5, "Older", "Alpha", ""),
    ("a", 6, "Loop", "Loop", ""),
    ("a", 7, "Delta", None, "[[Loop]] [[Broken]]"),
    ("a", 8, "Broken", "Nowhere", ""),
    ("a", 9, "Beta", None, "[[beta]]"),
    ("a", 10, None, None, "[[Delta]]"),
    ("b", 1, "Beta", None, "[[Alpha]]"),
]


def plain_ranks(articles, edges):
    """Many plain steps of the rank's definition."""
    out = Counter(a for a, _ in edges)
    rank = dict.fromkeys(articles, 1 / len(articles))
    for _ in range(400):
        came, ends = defaultdict(float), sum(r for a, r in rank.items() if not out[a])
        for a, b in edges:
            came[b] += rank[a] / out[a]
        rank = {a: 0.15 / len(articles) + 0.85 * (came[a] + ends / len(articles)) for a in articles}
    return rank


def check_ranks(rows, table):
    wikis = defaultdict(dict)
    for r in rows:
        wikis[r["wiki"]][r["page_id"]] = r
    for wiki, found in wikis.items():
        edges = {(r["page_id"], r["target_id"]) for r in table if r["wiki"] == wiki and r["target_id"] not in (None, r["page_id"])}
        expected = plain_ranks(list(found), edges)
        assert {i: r["rank"] for i, r in found.items()} == pytest.approx(expected, rel=5e-4)
        assert sum(r["rank"] for r in found.values()) == pytest.approx(1)
        assert {i: (r["links_in"], r["links_out"]) for i, r in found.items()} == {i: (sum(b == i for _, b in edges), sum(a == i for a, _ in edges)) for i in found}


def test_ranks_of_whole_dumps(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    table = convert.extract_links(spark, tables).collect()
    rows = convert.article_rank(spark, tables).collect()
    assert len(rows) > 10 and {r["target_id"] for r in table} - {None} <= {r["page_id"] for r in rows}
    check_ranks(rows, table)
