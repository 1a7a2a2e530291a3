"""Judge URLs by pattern rules without running every rule on every URL.

Each rule is filed under one word that any URL it fits must contain: the one
that is rarest among the URLs at hand. A URL's own words fetch its candidate
rules, and only those run their regular expression. Each distinct address is
judged once.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path; ``words`` are in every address that it fits.

    Of the rules that fit, the highest ``rank`` wins, then the longest name.
    """

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    rank: int = 0


def site_rule(site: str, verdict: str) -> Rule:
    """Rule for ``host`` or ``host/path``: the host and its subdomains, paths that start so."""
    host, slash, path = site.partition("/")
    whole = re.sub(r"[A-Za-z0-9]+$", "", path)  # a word at the end may go on in the address
    end = re.escape(slash + path) if slash else "(?=/|$)"
    return Rule(site, rf"^([^/]*\.)?{re.escape(host)}{end}", tuple(re.findall(r"[a-z0-9]+", f"{host}/{whole}".lower())), verdict, rank=1)


def label_rule(label: str, verdict: str = BLOCK) -> Rule:
    """Rule for hosts with ``label`` before a dot, as in ``ads.example.com``."""
    return Rule(f"{label}.", rf"^([^/]*\.)?{re.escape(label)}\.", (label,), verdict)


def term_rule(term: str, verdict: str = BLOCK) -> Rule:
    """Rule for a term of one or more words anywhere in host or path."""
    words = term.lower().split()
    return Rule(term, "(?i)(^|[^a-z0-9])" + "[^a-z0-9]+".join(map(re.escape, words)) + "([^a-z0-9]|$)", tuple(words), verdict)


#: Terms of gambling, adult, counterfeit and malware sites.
UNWANTED = ("casino", "poker", "free bets", "betting", "porn", "xxx", "escort", "cheap pills", "viagra", "replica watches", "payday loan", "warez", "crack download", "free money")
#: Host labels of servers that hold advertisements and trackers, not pages.
SERVICES = ("ad", "ads", "adserver", "banner", "pixel", "track", "tracker", "tracking")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host after the first ``://``, and the path up to query or fragment.

    Both are empty for null and for a text without ``://``.
    """
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _words(address: Column) -> Column:
    """Distinct words of an address, and the empty one, which files rules without words."""
    return F.array_union(F.split(F.lower(address), "[^a-z0-9]+"), F.array(F.lit("")))


def with_verdicts(pages: DataFrame, rules: list[Rule], name: str, url: str = "url") -> DataFrame:
    """``pages`` with a struct ``name`` of ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` and ``verdict`` are null where no rule fits. Null urls have an
    empty host and path.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    addresses = pages.select(F.concat(host, path).alias("address")).distinct()
    listed = spark.createDataFrame([(i, r.name, r.pattern, list(r.words) or [""], r.verdict, r.rank) for i, r in enumerate(rules)], "number int, rule string, pattern string, words array<string>, verdict string, rank int")

    wanted = listed.select("number", F.explode("words").alias("word"))
    seen = addresses.select(F.explode(_words(F.col("address"))).alias("word")).join(wanted.select("word").distinct(), "word").groupBy("word").count()
    rarest = wanted.join(seen, "word", "left").groupBy("number").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word")).alias("least"))
    index = listed.join(rarest, "number").select("rule", "pattern", "verdict", "rank", F.col("least.word").alias("word"))

    candidates = addresses.select("address", F.explode(_words(F.col("address"))).alias("word")).join(index, "word")
    fitting = candidates.where(F.expr("address rlike pattern"))
    best = fitting.groupBy("address").agg(F.max(F.struct("rank", F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    judged = best.select(F.struct("address", "best").alias(name))
    of = judged[name]
    found = F.struct(host.alias("host"), path.alias("path"), of["best"]["rule"].alias("rule"), of["best"]["verdict"].alias("verdict"))
    return pages.join(judged, F.concat(host, path) == of["address"], "left").select(*(pages[c] for c in pages.columns), found.alias(name))
