"""Settings and canonical headers against the sequential pass; URL helpers; audit and host SQL."""

import pytest
from pyspark.sql import functions as F

from crawlframe.functions.urls import basepath, last_segment, relative, rewrite_query, strip_query_params, url_host

from brute_force import load


def test_url_parts(spark):
    df = spark.createDataFrame([("http://u:p@h.example:81/a/b?x=1",), ("http://h.example:81/a/",),
                                ("https://h.example",), ("https://h.example/%E2%82%AC+x/",), ("not a url",)], "url string")
    u = F.col("url")
    got = [tuple(r) for r in df.select(url_host(u), relative(u), basepath(u), last_segment(u)).collect()]
    assert got == [
        ("h.example", "/a/b?x=1", "b", "b?x=1"),
        ("h.example", "/a/", "a", "/"),
        ("h.example", "", ".", "/"),
        ("h.example", "/%E2%82%AC+x/", "€+x", "/"),
        ("", "", "", ""),
    ]


def test_query_rewrites(spark):
    df = spark.createDataFrame([("https://h/p?utm_source=x&b=2&a=1&flag&&a=0",), ("https://h/p?utm_x=1",),
                                ("https://h/p",)], "url string")
    got = [r[0] for r in df.select(strip_query_params(F.col("url"))).collect()]
    assert got == ["https://h/p?a=1&a=0&b=2&flag=", "https://h/p", "https://h/p"]
    df2 = spark.createDataFrame([("/p?b=2&a=1&a=3#frag",)], "url string")
    out = df2.select(rewrite_query(F.col("url"), {"a": "9"}, delete=("b",))).first()[0]
    assert out == "/p?a=9#frag"
    out = df2.select(rewrite_query(F.col("url"), {"a": ""})).first()[0]
    assert out == "/p?b=2#frag"
