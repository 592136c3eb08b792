"""Inputs that real traffic holds but small tables rarely do: odd times, cookies, URLs, loads and repeats."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlframe.functions.timeparse import mixed_timestamp
from crawlframe.functions.urls import url_host
from crawlframe.operators.rounds import crawl_in_rounds
from crawlframe.operators.sessions import http_date, max_age_seconds, now_of, proxy_drift
from crawlframe.plans.runs import run_ingest
from crawlframe.sources.sinks import current_snapshot, snapshot_pointer, write_snapshot


def applied(spark, function, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("t"))).collect()]


def test_times_out_of_range_are_null(spark):
    texts = ["1700000000", "1700000000000", "1700000000000000000", "9" * 30, "253402300799999", "x", None]
    got = applied(spark, lambda t: F.unix_millis(mixed_timestamp(t)), texts)
    assert got == [1_700_000_000_000, 1_700_000_000_000, None, None, 253_402_300_799_999, None, None]


def test_max_age_has_a_limit_instead_of_an_overflow(spark):
    got = applied(spark, max_age_seconds, ["60", "0", "-5", str(2**63 - 1), "9" * 50, "-" + "9" * 50, "soon", ""])
    assert got == [60, 0, -5, 10**11, 10**11, -(10**11), None, None]


def test_two_digit_years_of_cookie_dates(spark):
    texts = ["Thu, 01-Jan-70 00:00:00 GMT", "Fri, 31-Dec-99 23:59:59 GMT", "01-Jan-69 00:00:00 GMT", "Wed, 21 Oct 2026 07:28:00 GMT"]
    got = applied(spark, lambda t: F.year(http_date(t)), texts)
    assert got == [1970, 1999, 2069, 2026]


def test_latest_time_does_not_depend_on_time_zones(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = spark.sql("SELECT timestamp_seconds(1700000000) AS ts")
        assert rows.select(F.unix_seconds(now_of(rows))).first()[0] == 1_700_000_000
        assert rows.select(now_of(rows.where("false"))).first()[0] is None
    finally:
        monkeypatch.undo()
        time.tzset()


def test_percent_sign_in_a_query_is_no_bad_escape(spark):
    urls = ["https://h.example/p?off=50%", "https://h.example/p%?x", "https://h.example/%41#a%", "https://h%.example/?%41"]
    assert applied(spark, url_host, urls) == ["h.example", "", "", ""]


def test_different_loads_add_up_and_repeated_ones_do_not(spark, sf001, odd, tmp_path):
    out = str(tmp_path / "out")
    counts = []
    for folder in (sf001, odd, sf001):
        run_ingest(spark, folder, out)
        counts.append(spark.read.parquet(f"{out}/requests").count())
    assert 0 < counts[0] < counts[1] == counts[2]


def test_rerun_of_an_older_batch_keeps_the_newer_snapshot(spark, tmp_path):
    folder = str(tmp_path / "cache")
    for name, rows in (("b1", 1), ("b2", 2), ("b1", 1)):
        write_snapshot(spark.range(rows), folder, name, snapshot_pointer(spark, folder)[0])
    assert snapshot_pointer(spark, folder)[0] == "b2"
    assert current_snapshot(spark, folder).count() == 2


def test_rounds_leave_nothing_open(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # The first three requests for a page get no answer, the fourth and fifth do.
    rows = [(f"r{i}", "shop", "g", start + dt.timedelta(seconds=i), None, False, True, i > 3, 200 if i > 3 else None) for i in range(1, 6)]
    schema = "rid string, instance string, gid string, ts timestamp, max_age_s long, serve_failures boolean, cache_enabled boolean, has_response boolean, response_status int"
    found = {r.rid: r.outcome for r in crawl_in_rounds(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"r1": "no_response", "r2": "no_response", "r3": "no_response", "r4": "fetched", "r5": "hit"}


def test_drift_is_found_where_a_proxy_changed(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("a", 1, "p1"), ("a", 2, "p1"), ("a", 3, "p2"), ("b", 1, "p1"), ("b", 2, "p1"), (None, 1, "p3")]
    rows = [(f"{s}{i}", "shop", s, start + dt.timedelta(minutes=i), p, True) for s, i, p in rows]
    schema = "rid string, instance string, session_id string, ts timestamp, proxy_url string, sessions_enabled boolean"
    found = {r.session_id: (r.fetches, r.drifted) for r in proxy_drift(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"a": (3, 1), "b": (2, 0)}
