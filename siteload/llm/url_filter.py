"""Judge urls by pattern rules that are indexed by their rarest literal token.

A long rule list can't be tried on every url. Each rule is therefore filed under one literal token that every
url it fits must contain: the one that the urls at hand use least. The tokens of a url fetch its candidate
rules by an equi-join, and only those candidates run their regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

SMALL_LIST = 8 << 20  #: characters in all rules of a list
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``text`` names the rule, ``regex`` decides, ``rank`` orders rules that fit the same url (highest wins)."""

    text: str
    action: str
    regex: str
    tokens: tuple[str, ...]
    kind: str
    rank: int


def site_rule(action: str, text: str) -> Rule:
    """``host/path``: fits the host and its subdomains where the url's path starts with the rule's path."""
    host, _, _ = text.partition("/")
    # The last token is left out if the path ends within it: /en/1 also fits /en/17.
    whole = re.findall("[a-z0-9]+", (text if text.endswith("/") else re.sub("[A-Za-z0-9]+$", "", text)).lower())
    return Rule(text, action, rf"^(?:[^/?#]*\.)?{_quoted(text)}", tuple(whole), "site", len(text))


def pattern_rule(action: str, text: str) -> Rule:
    """``*`` stands for any characters, ``^`` for a separator or an end; letters match in either case."""
    steps = {"*": ".*", "^": "(?:^|$|[^a-z0-9])"}
    regex = "(?is)" + "".join(steps.get(c) or _quoted(c) for c in text)
    whole = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", f"*{text.lower()}*")
    return Rule(text, action, regex, tuple(whole), "pattern", len(text))


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/_])", r"\\\1", text)


#: Kinds of sites whose pages are useless or harmful as training text.
BLOCKED_PATTERNS = [
    pattern_rule("block", text)
    for text in (
        "^cheap-pills^", "^online-pharmacy^", "^viagra^", "^cialis^", "^spam-farm^", "^link-farm^", "^seo-links^",
        "^casino^", "^poker^", "^betting^", "^porn^", "^xxx^", "^escort^", "^payday-loan^", "^payday-loans^",
        "^warez^", "^keygen^", "^crack^", "^torrent^", "^phishing^", "^malware^", "^free-money^", "^replica-watches^",
        ".exe^", ".apk^", "^wp-login^", "^cgi-bin^", "^doorway^*^redirect^",
    )
]


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _subject(url: Column) -> Column:
    """What the rules see: the host and all that follows; a url without a host starts with a slash."""
    rest = F.regexp_extract(url, "(?s)://[^/?#]*(.*)$", 1)
    return F.when(url.contains("://"), F.concat(host(url), rest)).otherwise(F.concat(F.lit("/"), url))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``site_rule``, ``site_action``, ``pattern_rule`` and ``pattern_action`` to every row of ``pages``.

    Each pair holds the highest-ranked rule of its kind that fits, or nulls; a tie goes to ``block``, then to the
    larger text. A null url fits no rule, repeated rows are judged alike, an empty table gives an empty one.
    Columns of these four names are replaced; all others stay. Finding the rarest tokens runs one job over the
    urls; it returns one count for each token of the rules.
    """
    spark = pages.sparkSession
    # A rule list of a known small size goes to all executors; with a longer one the tokens are shuffled.
    small = sum(len(rule.text) + len(rule.regex) for rule in rules) <= SMALL_LIST
    sent = F.broadcast if small else lambda rows: rows
    answers = [f"{kind}_{what}" for kind in ("site", "pattern") for what in ("rule", "action")]
    urls = pages.select(F.col(f"`{url}`").alias("url")).where("url is not null").distinct()
    subjects = urls.select("url", _subject(F.col("url")).alias("subject"))
    words = F.array_distinct(F.split(F.translate("subject", UPPER, LOWER), "[^a-z0-9]+"))
    tokens = subjects.select("url", "subject", F.explode(F.array_union(words, F.array(F.lit("")))).alias("token"))

    wanted = sorted({token for rule in rules for token in rule.tokens})
    seen = {}
    if wanted:
        asked = spark.createDataFrame([(token,) for token in wanted], "token string")
        seen = {r.token: r["count"] for r in tokens.join(sent(asked), "token").groupBy("token").count().collect()}
    index = spark.createDataFrame(
        # A rule without a whole token is filed under the empty one, which every url has.
        [(min(r.tokens, key=lambda t: (seen.get(t, 0), t), default=""), *r[:3], r.kind, r.rank) for r in rules],
        "token string, text string, action string, regex string, kind string, rank int",
    )
    fits = tokens.join(sent(index), "token").where("subject rlike regex")
    best = fits.groupBy("url").agg(
        *(F.max(F.when(F.col("kind") == kind, F.struct("rank", "action", "text"))).alias(kind) for kind in ("site", "pattern"))
    )
    # The host is a second key so that both sides are dealt out for this join alone: Spark can then split a hot url.
    found = best.select(
        F.col("url").alias("_url"), host(F.col("url")).alias("_host"),
        F.col("site.text").alias("site_rule"), F.col("site.action").alias("site_action"),
        F.col("pattern.text").alias("pattern_rule"), F.col("pattern.action").alias("pattern_action"),
    )
    left = pages.drop(*answers)
    own = F.col(f"`{url}`")
    return left.join(found, (own == F.col("_url")) & (host(own) == F.col("_host")), "left").drop("_url", "_host")
