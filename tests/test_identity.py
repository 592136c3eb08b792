"""Settings, fingerprint laws, rules and outbound headers on hand-made requests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlframe.operators.config import resolve_config, with_urls
from crawlframe.operators.identity import with_fingerprint
from crawlframe.operators.rules import InvalidRulesError, load_rules, validate_rules, winning_priority
from crawlframe.schemas import CRAWL_REQUESTS, INSTANCE_SETTINGS, INTERCEPT_RULES

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def settings(spark, force_ua=True):
    return spark.createDataFrame(
        [("i", None, force_ua, "desktop", None, None, True, True, True, True)], INSTANCE_SETTINGS
    )


def requests(spark, rows):
    data = [(rid, "i", T0, method, "https", "h.example", target, False, headers, body)
            for rid, method, target, headers, body in rows]
    return spark.createDataFrame(data, CRAWL_REQUESTS)


def gids(spark, rows, force_ua=True):
    df = with_fingerprint(resolve_config(with_urls(requests(spark, rows)), settings(spark, force_ua), True))
    return {r["rid"]: r["gid"] for r in df.collect()}


def test_sticky_cookie_values(spark):
    rows = [("a", "GET", "/", {}, None), ("b", "GET", "/", {"X-Ctl-Sticky-Cookies": [""]}, None),
            ("c", "GET", "/", {"x-ctl-sticky-cookies": ["T"]}, None),
            ("d", "GET", "/", {"X-Ctl-Sticky-Cookies": ["yes"]}, None),
            ("e", "GET", "/", {"X-Ctl-Sticky-Cookies": ["0"]}, None)]
    df = resolve_config(with_urls(requests(spark, rows)), settings(spark), True)
    got = {r["rid"]: r["sticky_cookies"] for r in df.collect()}
    assert got == {"a": True, "b": True, "c": True, "d": False, "e": False}


def test_freshness_values(spark):
    rows = [("a", "GET", "/", {"X-Ctl-Cache-Freshness": ["now"]}, None),
            ("b", "GET", "/", {"X-Ctl-Cache-Freshness": ["any"]}, None),
            ("c", "GET", "/", {"X-Ctl-Cache-Freshness": ["90"]}, None),
            ("d", "GET", "/", {"X-Ctl-Cache-Freshness": ["1 day"]}, None)]
    df = resolve_config(with_urls(requests(spark, rows)), settings(spark), True)
    got = {r["rid"]: r["max_age_s"] for r in df.collect()}
    assert got == {"a": 0, "b": None, "c": 90, "d": 604800}


def test_gid_ignores_order_case_forced_agent_and_controls(spark):
    base = {"Accept": ["a", "b"], "User-Agent": ["x"]}
    rows = [
        ("a", "GET", "/p?x=1", base, None),
        ("b", "GET", "/p?x=1", {"User-Agent": ["y"], "accept": ["a", "b"]}, None),
        ("c", "GET", "/p?x=1", {**base, "X-Ctl-Session-ID": ["s1"], "X-Ctl-Cache-Freshness": ["now"],
                                "Proxy-Connection": ["keep-alive"]}, None),
        ("d", "GET", "/p?x=1#frag", base, b""),
    ]
    g = gids(spark, rows)
    assert len(set(g.values())) == 1


def test_gid_changes_with_request(spark):
    base = {"Accept": ["a"]}
    rows = [
        ("a", "GET", "/p?x=1&y=2", base, None),
        ("b", "POST", "/p?x=1&y=2", base, None),
        ("c", "GET", "/p?x=1&y=2", base, b"v=1"),
        ("d", "GET", "/p?y=2&x=1", base, None),
        ("e", "GET", "/p?x=1&y=2", {**base, "X-Ctl-UA-Type": ["mobile"]}, None),
    ]
    g = gids(spark, rows)
    assert len(set(g.values())) == 5
    unforced = gids(spark, [("a", "GET", "/", {"User-Agent": ["x"]}, None),
                            ("b", "GET", "/", {"User-Agent": ["y"]}, None)], force_ua=False)
    assert unforced["a"] != unforced["b"]
    assert g["a"].startswith("h.example-")


def rules_df(spark, rows):
    return spark.createDataFrame(rows, INTERCEPT_RULES)


def test_lowest_priority_wins_and_validation(spark):
    rules = rules_df(spark, [
        (20, "b", "shop", None, False, 204, {}, b""),
        (10, "a", "(?i)SHOP", ["get"], False, 403, {}, b""),
        (30, "c", "^https://sandbox\\.", ["PUT"], True, 405, {}, b""),
    ])
    compiled = load_rules(rules)
    df = spark.createDataFrame([("https://shop.example/", "GET"), ("https://shop.example/", "POST"),
                                ("https://x.example/", "PUT"), ("https://sandbox.example/", "PUT")],
                               "url string, method string")
    got = [r[0] for r in df.select(winning_priority(compiled, F.col("url"), F.col("method"))).collect()]
    assert got == [10, 20, 30, None]
    # Made-up broken rules for the test.
    bad = rules_df(spark, [(1, "x", "(unclosed", None, False, 200, {}, b""),
                           (2, "y", "ok", None, False, 200, {}, b""), (2, "z", "ok", ["FETCH"], False, 200, {}, b""),
                           (3, "w", "ok", ["get", "Post"], False, 200, {}, b"")])
    errors = {r["name"]: (r["error"], r["methods_norm"]) for r in validate_rules(bad).collect()}
    assert errors == {"x": ("bad_regex", None), "y": ("duplicate_priority", None),
                      "z": ("duplicate_priority", ["FETCH"]), "w": (None, ["GET", "POST"])}
    with pytest.raises(InvalidRulesError):
        load_rules(bad)
