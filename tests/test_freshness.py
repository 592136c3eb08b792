"""Freshness recurrence: hand-written cases, batch boundaries, and keys cut into ranges."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crawlframe.operators.freshness import dedupe_fresh

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = ("instance string, gid string, ts timestamp, rid string, max_age_s long, serve_failures boolean, "
          "has_response boolean, status_code int")


def rows(spark, spec):
    """spec: (seconds, max_age, serve_failures, has_response, status)."""
    data = [("i", "g", T0 + dt.timedelta(seconds=s), f"r{n:05d}", m, sf, hr, st)
            for n, (s, m, sf, hr, st) in enumerate(spec)]
    return spark.createDataFrame(data, SCHEMA)


def decide(spark, spec, seeds=None, **kw):
    out = dedupe_fresh(rows(spark, spec), seeds=seeds, passthrough=["rid"], **kw).orderBy("rid").collect()
    return [r["decision"] for r in out], out


def test_age_runs_from_last_fetch(spark):
    got, _ = decide(spark, [(0, 10, False, True, 200), (6, 10, False, True, 200), (12, 10, False, True, 200)])
    assert got == ["fetched", "hit", "fetched"]


def test_limit_is_inclusive(spark):
    got, _ = decide(spark, [(0, 10, False, True, 200), (10, 10, False, True, 200)])
    assert got == ["fetched", "hit"]


def test_now_always_fetches(spark):
    got, _ = decide(spark, [(0, 0, False, True, 200), (0, 0, False, True, 200)])
    assert got == ["fetched", "fetched"]


def test_failed_entry_needs_serve_failures(spark):
    seeds = spark.createDataFrame([("i", "g", T0 - dt.timedelta(seconds=5), "old", 500)],
                                  "instance string, gid string, stored_at timestamp, stored_rid string, status_code int")
    got, out = decide(spark, [(0, 100, True, True, 200)], seeds=seeds)
    assert got == ["hit"] and out[0]["served_status"] == 500 and out[0]["anchor_rid"] == "old"
    got, out = decide(spark, [(0, 100, False, True, 200)], seeds=seeds)
    assert got == ["fetched"] and out[0]["reason"] == "failure"


def test_unanswered_fetch_keeps_old_anchor(spark):
    seeds = spark.createDataFrame([("i", "g", T0 - dt.timedelta(seconds=5), "old", 200)],
                                  "instance string, gid string, stored_at timestamp, stored_rid string, status_code int")
    got, out = decide(spark, [(0, 0, False, False, None), (1, 100, False, True, 200)], seeds=seeds)
    assert got == ["no_response", "hit"] and out[1]["anchor_rid"] == "old"


def sequential(spec):
    anchor, out = None, []
    for s, m, sf, hr, st in spec:
        ok = anchor is not None and m != 0 and (m is None or s - anchor[0] <= m) and (
            (anchor[1] is not None and (200 <= anchor[1] <= 399 or anchor[1] == 404)) or sf)
        if ok:
            out.append("hit")
        elif hr:
            out.append("fetched")
            anchor = (s, st)
        else:
            out.append("no_response")
    return out


def random_spec(n, seed, ages=(0, 5, 15, 60, None), statuses=(200, 200, 404, 500, 301)):
    rnd = random.Random(seed)
    spec, t = [], 0
    for _ in range(n):
        t += rnd.choice([0, 1, 3, 7, 20])
        spec.append((t, rnd.choice(ages), rnd.random() < 0.2, rnd.random() < 0.9,
                     rnd.choice(statuses)))
    return spec


def test_long_key_crosses_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        spec = random_spec(700, 1)
        got, _ = decide(spark, spec)
        assert got == sequential(spec)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("ages", [[0, 5, 15, 60, None], [None], [10**6], [30], [5, 10**13]])
@pytest.mark.parametrize("statuses", [[200, 200, 404, 500, 301], [500, 503]])
def test_frequent_key_over_many_ranges_matches_sequential(spark, ages, statuses):
    spec = random_spec(600, 2, ages, statuses)
    got, split = decide(spark, spec, ranges=9)
    assert got == sequential(spec)
    _, whole = decide(spark, spec, ranges=1)
    assert split == whole


def test_one_key_that_accepts_any_age_is_spread_over_all_ranges(spark):
    spec = [(n, None, False, True, 200) for n in range(900)]
    out = dedupe_fresh(rows(spark, spec), passthrough=["rid"], ranges=9)
    per_task = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) == 9 and max(per_task) < 200
    assert out.where("decision = 'hit' and anchor_rid = 'r00000'").count() == 899


def test_several_keys_and_null_keys_over_many_ranges(spark):
    first, second = (rows(spark, random_spec(150, seed)) for seed in (3, 4))
    second = second.withColumn("gid", F.lit(None).cast("string")).withColumn("rid", F.concat(F.lit("n"), "rid"))
    both = first.unionByName(second)
    out = dedupe_fresh(both, passthrough=["rid"], ranges=7).orderBy("rid").collect()
    assert [r["decision"] for r in out] == sequential(random_spec(150, 4)) + sequential(random_spec(150, 3))
