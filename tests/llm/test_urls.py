"""URL rules against plain Python, and the model on URLs it hasn't seen."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from peakreel.llm.urls import RULES, filter_urls, labelled_urls, url_verdicts


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:]
    return host, path[:min((path.index(c) for c in "?#" if c in path), default=len(path))]


def plain_rule(host, path):
    fits = [(d + p, v) for v, d, p in RULES if ("." + host).endswith("." + d) and path.startswith(p)]
    return max(fits, key=lambda f: len(f[0]), default=(None, None))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rules_on_all_pages(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = url_verdicts(spark, root).collect()
    urls = sorted((r.page_id, plain_parts(r.url)) for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect())
    assert sorted((r.page_id, (r.host, r.path)) for r in got) == urls
    for r in got:
        rule, verdict = plain_rule(r.host, r.path)
        assert r.rule == rule and r.verdict in ({verdict} if rule else {"allow", "block"})


def test_odd_urls(spark):
    urls = [None, "", "no scheme/en/", "http://", "http://A.EXAMPLE.net/en/x?q=/de/#y", "x://É.org/fr/\n1", "a://b://c.net/d", "http://net?x", "http://net/",
            "http://myexample.com/de/", "http://example.com/de/", "http://example.com/DE/", "https://u:p@h.org:80/fr/", "http://c.org#/fr/", "http://z.com/" + "q" * 100_000]
    pages = spark.createDataFrame([(u, "x", "y") for u in urls] * 2, "url string, host string, prediction string")
    got = filter_urls(pages, RULES, labelled_urls(spark)).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path) == plain_parts(r.page.url)
        rule, verdict = plain_rule(r.host, r.path)
        assert r.rule == rule and (rule is None or r.verdict == verdict)
    assert filter_urls(pages.limit(0), RULES, labelled_urls(spark)).count() == 0


def test_model_on_held_out_urls(spark):
    labels = labelled_urls(spark).withColumn("part", F.crc32("url") % 5)
    right = total = 0
    for part in range(5):
        judged = filter_urls(labels.where(F.col("part") == part), [], labels.where(F.col("part") != part))
        right += judged.where((F.col("verdict") == "block") == F.col("page.blocked")).count()
        total += judged.count()
    print(right, total)
    assert right / total > 0.8


def test_one_kind_of_labels(spark):
    pages = spark.createDataFrame([("http://a.com/",), ("http://b.net/",)], "url string")
    for labels in (labelled_urls(spark).where("blocked"), labelled_urls(spark).limit(0), labelled_urls(spark).withColumn("blocked", F.lit(None).cast("boolean"))):
        assert {r.host: r.verdict for r in filter_urls(pages, RULES, labels).collect()} == {"a.com": "allow", "b.net": "block"}
