"""Cascades are exact for every key of the corpus; urls are split and judged by the longest rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from beatlab.llm import url_filter as uf


@pytest.mark.parametrize("share", [0, 2, 50, 1000])
def test_cascade_is_exact(spark, share):
    keys = spark.range(3000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 1000 < share).alias("listed"))
    assert keys.where(uf.cascade(keys, most=700) != F.col("listed")).count() == 0


def test_urls(spark):
    # Urls made up for the test.
    cases = {
        "https://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://spam-farm.example.org/en/7": ("spam-farm.example.org", "/en/7", "org/", "allow"),
        "http://spam-farm.example.net/en/7": ("spam-farm.example.net", "/en/7", None, "block"),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "http://notcom/de/": ("notcom", "/de/", None, "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://x.net?u=http://y.com/de/": ("x.net", "", None, "allow"),
        "no host": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocked = spark.createDataFrame([("spam-farm.example.net",), ("spam-farm.example.org",), ("never.asked",), (None,)], "host string")
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate([*cases, None])], "page_id long, url string, host string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in uf.judge_urls(pages, blocked).collect()}
    assert out == dict(enumerate([*cases.values(), cases[None]]))
    assert uf.judge_urls(pages.limit(0), blocked).count() == 0


def test_hosts_are_listed_by_the_content_of_their_pages(spark):
    # Pages made up for the test.
    rows = [("http://a.net/1", "<p>Casino</p>"), ("http://A.net/2", "<p>news</p>"), ("http://b.net/", "casinos"), ("http://c.net/", None), (None, "pills")]
    pages = spark.createDataFrame(rows, "url string, html string")
    assert [r.host for r in uf.hosts_with_unwanted_pages(pages).collect()] == ["a.net"]
