"""Saved-page parsing, link graph, pager chains and frontier on hand-made pages."""

import datetime as dt
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from crawlframe.session import configure

# Made-up page for the test: unclosed tags, entities, a script and a comment that hold links.
PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute; &amp; co</title>
<script>var s = '<p>x</p><a href="/not-a-link">no</a>';</script></head><body>
<nav><ul><li><a href="/">Home<li><A HREF=/about>About</A><li><a href='rel/x.html'> Rel  &amp; more </a></ul></nav>
<h1>outside</h1><article><h1>  Main
 title </h1><p>one<p>two <a href=" ../up.html#frag ">Up</a>
<!-- <a href="/commented">hidden</a> -->
<a href="">self</a><a href="mailto:x@y.example">mail</a><a href="//other.example/p">proto</a>
<a name="anchor-only">no href</a></article>
<ul><li class="item next"><a href="page-2.html#top">Next</a></li></ul><footer> foot &copy; </footer></body></html>"""


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(pid, url, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h), "text/html", html)
         for pid, url, h, html in rows],
        "page_id long, url string, saved_at timestamp, content_type string, html string",
    )


def test_tasks_are_handed_few_pages_at_once(spark):
    @F.pandas_udf("long")
    def held(html: pd.Series) -> pd.Series:
        return pd.Series([html.str.len().sum()] * len(html))

    # Made-up pages of 4,000 characters each, all in one partition.
    pages = configure(spark).range(0, 4_000, 1, 1).select(F.repeat(F.lit("x"), 4_000).alias("html"))
    assert pages.select(held("html").alias("held")).agg(F.max("held")).first()[0] < 4_000_000


def python_steps(df):
    """How many Python processes each task of a plan may need."""
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
