"""URL rules and host reputations on pages made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from coldline.llm import url_filter as U

RULES = [U.UrlRule.parse(*r) for r in (("allow", "org/"), ("block", "a.org/x"), ("block", "Shop.com/"))]


def test_parts_of_urls(spark):
    urls = {"http://A.Org/x/Y?q=/z": ("a.org", "/x/Y"), "https://b.com": ("b.com", ""), "x://h#f": ("h", ""),
            "http://h?u=http://other/": ("h", ""), "mailto:me": ("", ""), None: ("", ""), "": ("", ""),
            "a\nb://Ünï.DE:80/\n": ("Ünï.de:80", "/\n"), "://": ("", "")}
    rows = (spark.createDataFrame([(u,) for u in urls], "url string")
            .select("url", U.url_host(F.col("url")), U.url_path(F.col("url"))).collect())
    assert {r[0]: (r[1], r[2]) for r in rows} == urls


def test_longest_rule_wins_on_host_and_subdomains(spark):
    cases = {("a.org", "/x1"): ("a.org/x", False), ("w.a.org", "/x"): ("a.org/x", False), ("a.org", "/y"): ("org/", True),
             ("ba.org", "/x"): ("org/", True), ("org", "/"): ("org/", True), ("a.org", ""): None,
             ("shop.com", "/"): ("shop.com/", False), ("myshop.com", "/"): None, ("", ""): None}
    rows = (spark.createDataFrame(list(cases), "host string, path string")
            .withColumn("found", U.matching_rule(F.col("host"), F.col("path"), RULES)).collect())
    assert {(r.host, r.path): r.found and tuple(r.found) for r in rows} == cases


def test_registered_domains(spark):
    hosts = {"www.a.com": ("com", "a.com"), "a.com": ("com", "a.com"), "com": ("com", "com"), "": ("", ""),
             "x.y.co.uk": ("co.uk", "y.co.uk"), "co.uk": ("co.uk", "co.uk")}
    suffix = U.public_suffix(F.col("host"))
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select(
        "host", suffix, U.registered_domain(F.col("host"), suffix)).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == hosts


def outcomes(spark, hosts):
    return spark.createDataFrame([(h, i < bad) for h, (n, bad) in hosts.items() for i in range(n)],
                                 "host string, bad boolean")


def test_few_outcomes_lean_on_the_domain(spark):
    rng = random.Random(4)
    hosts = {f"h{i}.good{i % 9}.com": (40, sum(rng.random() < 0.03 for _ in range(40))) for i in range(60)}
    hosts |= {f"h{i}.spam.net": (40, sum(rng.random() < 0.9 for _ in range(40))) for i in range(10)}
    hosts |= {"new.spam.net": (1, 0), "new.good1.com": (1, 1), "big.org": (3000, 2900)}
    found = {r.host: r for r in U.host_reputations(spark, outcomes(spark, hosts)).collect()}
    assert set(found) == set(hosts) and all(r.n_pages == hosts[h][0] for h, r in found.items())
    assert found["new.spam.net"].bad_share > found["new.good1.com"].bad_share
    assert found["big.org"].bad_share_bound > 0.8 and found["h1.good1.com"].bad_share_bound < 0.1
    assert all(0 <= r.bad_share_bound <= r.bad_share <= 1 for r in found.values())
    pages = spark.createDataFrame([(1, "http://h1.spam.net/"), (2, "http://h1.good1.com/"), (3, "http://new.info/"),
                                   (4, "http://w.a.org/x"), (5, None), (5, None)], "page_id long, url string")
    judged = U.filter_urls(pages, U.host_reputations(spark, outcomes(spark, hosts)), RULES).collect()
    assert sorted((r.page_id, r.verdict) for r in judged) == [
        (1, "block"), (2, "allow"), (3, "allow"), (4, "block"), (5, "allow"), (5, "allow")]


def test_outcomes_of_pages_and_no_outcomes_at_all(spark):
    text = "fish landed at the quay " * 8
    pages = spark.createDataFrame(
        [(1, "http://a/", f"<p>{text}</p>"), (2, "http://b/", f"<script>{text}</script>"), (3, None, None),
         (4, "http://c/", text.replace("fish", "fish*** ###"))], "page_id long, url string, html string")
    assert {r.host: r.bad for r in U.page_outcomes(pages).collect()} == {"a": False, "b": True, "": True, "c": True}
    none = U.host_reputations(spark, spark.createDataFrame([], "host string, bad boolean"))
    assert none.count() == 0
    assert [r.verdict for r in U.filter_urls(pages.where("page_id = 1"), none, []).collect()] == ["allow"]


def test_a_rule_needs_a_known_verdict():
    with pytest.raises(ValueError):
        U.UrlRule.parse("maybe", "a.org/")
