from __future__ import annotations

import re

from wikiload.llm import url_filter
from wikiload.llm.url_filter import ALLOW, BLOCK, Rule, site_rule, term_rule, with_verdicts

RULES = [site_rule("net/", BLOCK), site_rule("example.net/en/", ALLOW), site_rule("a.org/x", BLOCK), site_rule("org", ALLOW), term_rule("free bets"), url_filter.label_rule("ads"), Rule("digits", r"\d{5}", (), BLOCK)]
URLS = [
    None, "", "no scheme", "http://x.net", "http://x.net/", "HTTPS://WWW.Example.NET/en/1?q#f", "http://example.net/EN/", "http://notexample.net/en/",
    "http://a.org/xyz", "http://b.a.org/x", "http://a.org/y", "http://free-bets.com/", "http://com/free/bets", "http://freebets.com", "x://h?y://net/", "http://c.com/12345", "http://net/\n/a", "http://organic.com/", "http://ads.c.com/", "http://a.org",
]


def test_verdicts_equal_running_every_rule(spark):
    rows = with_verdicts(spark.createDataFrame([(u, "r", "v") for u in URLS * 2], "url string, rule string, verdict string"), RULES, "judged").collect()
    assert len(rows) == 2 * len(URLS)
    for row in rows:
        _, found, rest = (row["url"] or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if found else ""
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [r for r in RULES if re.search(r.pattern, host + path)]
        best = max(fits, key=lambda r: (r.rank, len(r.name), r.name), default=None)
        assert tuple(row["judged"]) == (host, path, best and best.name, best and best.verdict), row["url"]


def test_expected_answers(spark):
    rows = with_verdicts(spark.createDataFrame([(u,) for u in URLS], "url string"), RULES, "j").collect()
    rule = {r["url"]: r["j"]["rule"] for r in rows}
    assert rule["http://x.net"] is None and rule["http://x.net/"] == "net/"
    assert rule["HTTPS://WWW.Example.NET/en/1?q#f"] == "example.net/en/"
    assert rule["http://organic.com/"] is None and rule["http://ads.c.com/"] == "ads." and rule["http://a.org"] == "org"
    assert rule["http://a.org/xyz"] == "a.org/x" and rule["http://free-bets.com/"] == "free bets"


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.b/",)], "url string")
    assert with_verdicts(pages, [], "j").first()["j"]["verdict"] is None
    assert with_verdicts(pages.limit(0), RULES, "j").count() == 0
