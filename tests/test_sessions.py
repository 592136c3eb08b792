"""Cookie jars, cookie attachment, session creation and reproducible picks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crawlframe.operators import sessions as sess
from crawlframe.operators.pools import EmptyPoolError, proxy_pool
from crawlframe.plans import sessions as jobs
from crawlframe.plans.context import Crawl
from crawlframe.sizing import broadcast_if_small

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
ATTEMPTS = ("rid string, instance string, session_id string, url_host string, ts timestamp, outcome string, "
            "response_headers map<string,array<string>>")


def test_cookie_set_then_deleted(spark):
    # Made-up cookies for the test.
    rows = [
        ("r1", "i", "s", "h", T0, "fetched", {"Set-Cookie": ["a=1; Path=/"]}),
        ("r2", "i", "s", "h", T0 + dt.timedelta(seconds=1), "fetched", {"set-cookie": ["a=; Max-Age=0"]}),
        ("r3", "i", "s", "h", T0 + dt.timedelta(seconds=2), "no_response", None),
        ("r4", "i", "s", "other", T0 + dt.timedelta(seconds=3), "no_response", None),
    ]
    got = {r["rid"]: r["cookie_header"] for r in sess.attach_cookies(spark.createDataFrame(rows, ATTEMPTS)).collect()}
    assert got == {"r1": None, "r2": "a=1", "r3": None, "r4": None}


def test_a_busy_session_gets_the_same_cookies_in_many_pieces(spark):
    # Made-up cookies for the test: one jar that changes all the time, and a small one without a host.
    rng = random.Random(4)
    rows, expected, jar = [], {}, {}
    for i in range(400):
        rid, now = f"r{i:03}", i // 2
        live = sorted((name, value) for name, (value, until) in jar.items() if until > now)
        expected[rid] = "; ".join(f"{name}={value}" for name, value in live) or None
        name, age = rng.choice("abcdefgh"), rng.choice([0, 3, 40, 300])
        headers = {"Set-Cookie": [f"{name}={i}; Max-Age={age}"]} if rng.random() < 0.3 else None
        if headers:
            jar[name] = (str(i), now + age)
        rows.append((rid, "i", "s", "h", T0 + dt.timedelta(seconds=now), "fetched", headers))
    for i in range(3):
        rows.append((f"x{i}", "i", "s", None, T0 + dt.timedelta(seconds=i), "fetched", {"Set-Cookie": [f"k={i}"]}))
        expected[f"x{i}"] = f"k={i - 1}" if i else None
    attempts = spark.createDataFrame(rows, ATTEMPTS)
    for ranges in (1, 9):
        got = sess.attach_cookies(attempts, ranges=ranges).collect()
        assert len(got) == len(rows) and {r["rid"]: r["cookie_header"] for r in got} == expected


def test_cookie_jar_last_write_and_expiry(spark):
    # Made-up cookies for the test.
    rows = [
        ("r1", "i", "s", "h", T0, "fetched", {"Set-Cookie": ["a=1", "b=2; Max-Age=10", "c=3; Expires=Wed, 01 Jan 2031 00:00:00 GMT"]}),
        ("r2", "i", "s", "h", T0 + dt.timedelta(seconds=5), "fetched", {"Set-Cookie": ["a=9", "d=4; Max-Age=0"]}),
    ]
    flags = {"sessions_enabled": F.lit(True), "sticky_cookies": F.lit(True)}
    writes = sess.cookie_writes(spark.createDataFrame(rows, ATTEMPTS).withColumns(flags))
    jar = {r["name"]: (r["value"], r["expires_at"]) for r in sess.cookie_jars(writes, T0 + dt.timedelta(seconds=30)).collect()}
    assert set(jar) == {"a", "c"} and jar["a"][0] == "9" and jar["c"][1].year == 2031


def test_sessions_only_from_misses_and_existing_win(spark, sf001):
    rows = jobs.build_sessions(spark, sf001)
    known = spark.read.parquet(f"{sf001}/known_sessions.parquet")
    assert rows.count() == rows.select("instance", "session_id").distinct().count()
    assert rows.where("not is_new").count() == known.dropDuplicates(["instance", "session_id"]).count()
    routed = Crawl(spark, sf001).routed()
    only_hits = routed.where("session_id is not null").groupBy("instance", "session_id").agg(
        F.count_if(F.col("outcome").isin("fetched", "no_response")).alias("m")
    ).where("m = 0")
    new = rows.where("is_new").select("instance", "session_id")
    assert new.join(only_hits, ["instance", "session_id"], "left_semi").count() == 0


def test_picks_are_reproducible(spark, sf001):
    a = sorted(jobs.assign_proxy(spark, sf001).collect())
    b = sorted(jobs.assign_proxy(spark, sf001).collect())
    assert a == b
    pool = {r["proxy_url"] for r in jobs.load_proxy_pool(spark, sf001).collect()}
    known = {r["proxy_url"] for r in spark.read.parquet(f"{sf001}/known_sessions.parquet").collect()}
    assert {r["proxy_url"] for r in a} <= pool | known


def test_drift_counts_logged_fetches_of_named_sessions(spark, sf001):
    log = Crawl(spark, sf001).table("legacy_log")
    named = log.where("not cache_hit and session_id != '' and get_json_object(session, '$.ProxyURL') != ''")
    drift = jobs.session_proxy_drift(spark, sf001)
    assert drift.agg(F.sum("fetches")).first()[0] == named.count() > 0
    assert drift.where("drifted > fetches or drift_share not between 0 and 1").isEmpty()


def test_pool_slots_follow_line_numbers_over_partitions(spark):
    lines = [(n, f" http://10.0.0.{n}:80\r" if n % 3 else "  ") for n in range(1, 60)]
    table = spark.createDataFrame(lines[::-1], "line_no int, line string").repartition(7)
    got = [(r["slot"], r["proxy_url"]) for r in proxy_pool(table).orderBy("slot").collect()]
    assert got == list(enumerate(line.strip() for _, line in lines if line.strip()))


def test_empty_pool_is_refused_only_when_required(spark):
    blank = spark.createDataFrame([(1, " ")], "line_no int, line string")
    assert proxy_pool(blank, require_non_empty=False).count() == 0
    with pytest.raises(EmptyPoolError):
        proxy_pool(blank)


def test_large_lookup_tables_are_not_broadcast(spark):
    rows = spark.range(50).withColumn("text", F.repeat(F.lit("x"), 100))
    assert "broadcast" in broadcast_if_small(rows)._jdf.queryExecution().toString()
    for limits in ({"rows": 49}, {"size": 5_000}):
        assert "broadcast" not in broadcast_if_small(rows, **limits)._jdf.queryExecution().toString()
