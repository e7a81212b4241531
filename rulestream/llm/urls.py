"""URL rules found by their rarest literal token.

Thousands of patterns can't all be tried on every URL.  Each rule is filed
under the one of its literal tokens that is rarest in the URLs at hand; the
tokens of a URL then fetch the few rules that could fit, and only those run
their regular expression.  Everything is DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Kinds of pages without prose: sign-in, shopping and search pages, feeds, sessions. ``*`` stands for any text.
PAGE_PATTERNS = (
    "/login/", "/signin/", "/signup/", "/register/", "/logout/", "/cart/", "/checkout/", "/basket/", "/wp-admin/", "/wp-login.php",
    "/cgi-bin/", "/search?*q=", "/search/?*q=", "?*&sessionid=", "?sessionid=", "?*&phpsessid=", "?phpsessid=", "/feed/rss/", "/ads/*click",
    ".casino/", ".porn/", ".xxx/",
)


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs that ``regex`` finds; ``rank`` decides between several, the highest wins."""

    name: str | None
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """Rule for ``host/path``: that host and its subdomains, for paths that start with the given one."""
    whole = site if site.endswith("/") else re.sub(r"[a-z0-9]+$", "", site.lower()) or site
    return Rule(site, verdict, r"^(?:[^/]*\.)?" + re.escape(site), _tokens(f".{whole}"), 1_000_000 + len(site))


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """Rule for a literal text anywhere in the lower-cased URL, with ``*`` for any text."""
    tokens = tuple(t for part in pattern.split("*") for t in _tokens(part))
    return Rule(None, verdict, ".*".join(map(re.escape, pattern.split("*"))), tokens, len(pattern))


def _tokens(literal: str) -> tuple[str, ...]:
    """Runs of letters and digits with another character on both sides, so they are whole tokens of any fitting URL."""
    return tuple(re.findall(r"(?<=[^a-z0-9])[a-z0-9]+(?=[^a-z0-9])", literal.lower()))


def host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: str | Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _table(pages: DataFrame, rows: list[tuple], columns: dict[str, str]) -> DataFrame:
    """A small table made of literals."""
    typed = [F.struct(*(F.lit(v).cast(t).alias(c) for v, (c, t) in zip(row, columns.items()))) for row in rows]
    return pages.sparkSession.range(1).select(F.inline(F.array(*typed)))


def judged(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rule`` is the name of the deciding rule, null for unnamed ones.  URLs that
    no rule fits, and null URLs, get the verdict ``otherwise``.  Repeated rows
    are judged each; other columns are ignored.
    """
    low = F.translate("url", UPPER, LOWER)
    urls = pages.select("url").where("url is not null")
    tokens = urls.select("url", F.explode(F.array_distinct(F.split(low, "[^a-z0-9]+"))).alias("token"))
    literal = sorted({t for rule in rules for t in rule.tokens})
    listed = _table(pages, [(t,) for t in literal], {"token": "string"})
    seen = {r[0]: r[1] for r in tokens.join(F.broadcast(listed), "token").groupBy("token").count().collect()}
    filed = [
        (min(rule.tokens, key=lambda t: (seen.get(t, 0), t)), rule.name, rule.verdict, rule.regex, rule.rank, rule.name is None)
        for rule in rules
    ]
    index = _table(pages, filed, {
        "token": "string", "rule": "string", "verdict": "string", "regex": "string", "rank": "int", "anywhere": "boolean",
    })
    site = F.concat(host("url"), path("url"))
    best = (
        tokens.join(F.broadcast(index), "token")
        .where(F.regexp(F.when(F.col("anywhere"), low).otherwise(site), F.col("regex")))
        .groupBy("url").agg(F.max(F.struct("rank", "rule", "verdict")).alias("best"))
    )
    return pages.select("page_id", "url").join(best, "url", "left").select(
        "page_id", host("url").alias("host"), path("url").alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
