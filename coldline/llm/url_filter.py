"""Filters pages by their URL: written rules first, then the reputation of the host.

A host's reputation comes from outcomes of its pages (bad or not). Few outcomes say little,
so they are weighed against a prior from the other hosts of its registered domain, that one
against the other domains of its suffix, and that against all pages. How much a prior weighs
follows from the outcomes themselves: the more alike the hosts of a domain are, the more
outcomes it takes to tell one apart from them. A host is blocked once its share of bad pages
is above a limit even at the lower bound of its posterior distribution.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.llm.corpus import WORD
from coldline.session import materialize

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Labels that form a public suffix together with a country code, as in "co.uk".
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]

#: A host is blocked if the share of its bad pages exceeds this limit at the lower bound.
MAX_BAD_SHARE = 0.2
#: The bound lies so many standard deviations below the mean. By Cantelli's inequality the share
#: is below it with a probability of at most 1 / (1 + 2**2), whatever the shape of the posterior.
BOUND_DEVIATIONS = 2.0

#: Pages with fewer words, or more symbols for each word, have a bad outcome.
MIN_PAGE_WORDS = 20
MAX_SYMBOLS_PER_WORD = 0.1
SYMBOLS = "[#*$%|<>]"
UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^<>]*>|&[a-z0-9#]+;"
#: Outcomes that a prior is worth at least and at most. The latter lets a rare bad host stand out
#: by its own outcomes, however even the others are.
PRIOR_WEIGHTS = (0.001, 200.0)


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with its subdomains, where the path begins with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    @staticmethod
    def parse(verdict: str, pattern: str) -> UrlRule:
        """A rule from "allow" or "block" and a pattern such as "example.org/news/"."""
        if verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be 'allow' or 'block', not {verdict!r}")
        host, slash, path = pattern.partition("/")
        return UrlRule(verdict == "allow", host.lower(), slash + path)


#: The rules of the standard run.
PAGE_RULES = [UrlRule.parse(*rule) for rule in (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
    ("block", "com/de/"))]


def url_host(url: Column) -> Column:
    """What stands between the first "://" and the path, in lower case; empty without "://"."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(after, ASCII_UPPER, ASCII_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without "://"."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``allow``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))
                       ).otherwise(found)
    return found


def public_suffix(host: Column) -> Column:
    """The last label of a host, or the last two where they form a suffix of a country."""
    country = rf"(?:^|\.)((?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}})$"
    pair = F.regexp_extract(host, country, 1)
    return F.when(pair != "", pair).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column, suffix: Column) -> Column:
    """The suffix of a host with one label more, if it has one."""
    labels = F.size(F.split(suffix, r"\.")) + 1
    parts = F.split(host, r"\.")
    return F.array_join(F.slice(parts, F.greatest(F.lit(1), F.size(parts) - labels + 1), labels), ".")


def page_outcomes(pages: DataFrame) -> DataFrame:
    """(``host``, ``bad``) per page: bad ones have few words or many symbols in their visible text.

    A missing page counts as empty, so it is bad.
    """
    text = F.regexp_replace(F.coalesce("html", F.lit("")), UNSEEN, " ")
    seen = pages.select(url_host(F.col("url")).alias("host"), F.regexp_count(text, F.lit(WORD)).alias("words"),
                        F.regexp_count(text, F.lit(SYMBOLS)).alias("symbols"))
    return seen.select("host", ((F.col("words") < MIN_PAGE_WORDS)
                                | (F.col("symbols") > F.col("words") * MAX_SYMBOLS_PER_WORD)).alias("bad"))


def prior_weight(groups: DataFrame, parent: str) -> float:
    """How many outcomes a prior from the ``parent`` column is worth to the groups within it.

    ``groups`` have ``n`` outcomes with a ``share`` of bad ones. By the method of moments:
    ``alike``, the share of variance that lies between groups, is what their shares scatter
    beyond what their numbers of outcomes explain. A group's weight ends at 1, so that one
    with a third of all outcomes does not decide alone.
    """
    weight, share = F.expr("n / (n + 20)"), F.col("share")
    inside = groups.groupBy(parent).agg(
        F.sum(weight).alias("w"), F.sum(weight * weight).alias("ww"), F.sum(weight / F.col("n")).alias("w_n"),
        F.sum(weight * weight / F.col("n")).alias("ww_n"), F.sum(weight * share).alias("ws"),
        F.sum(weight * share * share).alias("wss")).withColumn("v", F.expr("ws / w * (1 - ws / w)"))
    got = inside.agg(
        F.sum(F.expr("wss - ws * ws / w - v * (w_n - ww_n / w)")).alias("between"),
        F.sum(F.expr("v * (w - ww / w - w_n + ww_n / w)")).alias("possible")).first()
    least, most = PRIOR_WEIGHTS
    alike = got.between / got.possible if got.possible and got.possible > 0 else 0.0
    return max(least, min(most, (1 - alike) / alike)) if alike > 0 else most


def _summed(groups: DataFrame, weight: float, *keys: str) -> DataFrame:
    """Add up groups by ``keys``; the outcomes of one count for less the more alike they are."""
    n = F.col("n") / (1 + (F.col("n") - 1) / (1 + weight))
    return (groups.groupBy(*keys).agg(F.sum(n).alias("n"), (F.sum(n * F.col("share")) / F.sum(n)).alias("share")))


def host_reputations(spark: SparkSession, outcomes: DataFrame) -> DataFrame:
    """(``host``, ``n_pages``, ``bad_share``, ``bad_share_bound``): posterior mean and lower bound per host.

    ``outcomes`` has a ``host`` and whether a page was ``bad`` per row. Outcomes without a
    host or verdict are left out; repeated ones count again. A prior leaves out the group it
    is for, so no outcome counts twice.
    """
    suffix = public_suffix(F.col("host"))
    hosts = materialize(
        spark, outcomes.where(F.col("host").isNotNull() & F.col("bad").isNotNull())
        .groupBy("host").agg(F.count("*").alias("n"), (F.count_if("bad") / F.count("*")).alias("share"))
        .withColumn("suffix", suffix).withColumn("domain", registered_domain(F.col("host"), F.col("suffix"))),
        "host_outcomes")
    of_domain = prior_weight(hosts, "domain")
    domains = _summed(hosts, of_domain, "suffix", "domain")
    of_suffix = prior_weight(domains, "suffix")
    suffixes = _summed(domains, of_suffix, "suffix")
    of_all = prior_weight(suffixes.withColumn("all", F.lit(1)), "all")
    overall = _summed(suffixes, of_all).first().share or 0.0

    def weighed(prior: Column, weight: float, group: str, part: str = "", part_weight: float = 0.0) -> Column:
        """The prior, moved by the outcomes of a group but for those of one part of it."""
        n, share = F.col(f"{group}.n"), F.col(f"{group}.share")
        bad = n * share
        if part:
            left_out = F.col(f"{part}.n") / (1 + (F.col(f"{part}.n") - 1) / (1 + part_weight))
            n = F.greatest(F.lit(0.0), n - left_out)
            bad = F.least(n, F.greatest(F.lit(0.0), bad - left_out * F.col(f"{part}.share")))
        return (prior * weight + bad) / (n + weight)

    from_suffix = weighed(F.lit(overall), of_all, "s", "d", of_suffix)
    from_domain = weighed(from_suffix, of_suffix, "d", "h", of_domain)
    judged = (hosts.alias("h").join(domains.alias("d"), F.col("h.domain") == F.col("d.domain"))
              .join(suffixes.alias("s"), F.col("h.suffix") == F.col("s.suffix"))
              .select("h.host", F.col("h.n").alias("n_pages"),
                      weighed(from_domain, of_domain, "h").alias("bad_share")))
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n_pages") + of_domain + 1))
    return judged.withColumn("bad_share_bound", F.greatest(
        F.lit(0.0), F.col("bad_share") - BOUND_DEVIATIONS * deviation))


def filter_urls(pages: DataFrame, reputations: DataFrame, rules: list[UrlRule],
                max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Whether to allow or block each page: by the longest rule that fits, else by its host's reputation.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and
    ``bad_share_bound``. A page without a URL has an empty host, judged like any other; one
    of a host without outcomes is allowed. Repeated rows stay. ``rules`` are written by hand;
    a long list of hosts to block is better given as bad outcomes.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    bound = F.coalesce("bad_share_bound", F.lit(0.0))
    allowed = F.coalesce(F.col("found.allow"), bound <= max_bad_share)
    return (parts.join(reputations.select("host", "bad_share_bound"), "host", "left")
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.when(allowed, "allow").otherwise("block").alias("verdict"), "bad_share_bound"))


def corpus_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter the pages of a tables folder by the standard rules and their own outcomes."""
    pages = spark.read.schema("page_id bigint, url string, html string").parquet(
        os.path.join(tables_dir, "pages.parquet"))
    return filter_urls(pages, host_reputations(spark, page_outcomes(pages)), PAGE_RULES)
