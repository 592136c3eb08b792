"""Writers: the crawl batch run is idempotent and chains through its cache snapshots."""

import os

import pytest
from pyspark.sql import functions as F

from crawlframe.operators.rules import InvalidRulesError
from crawlframe.plans.runs import run_crawl_batch, run_ingest, run_page_records
from crawlframe.sources.sinks import current_snapshot


def test_two_batches_carry_sessions_and_cookies_like_one(spark, data_root, tmp_path):
    whole = os.path.join(data_root, "sf0.001")
    requests = spark.read.parquet(f"{whole}/crawl_requests.parquet")
    middle = requests.select(F.percentile_approx(F.unix_micros("ts"), 0.5)).first()[0]
    for name, part in (("early", F.unix_micros("ts") < middle), ("late", F.unix_micros("ts") >= middle)):
        os.makedirs(tmp_path / name)
        for table in os.listdir(whole):
            if table != "crawl_requests.parquet":
                os.symlink(os.path.join(whole, table), tmp_path / name / table)
        requests.where(part).coalesce(1).write.parquet(str(tmp_path / name / "crawl_requests.parquet"))
    run_crawl_batch(spark, whole, str(tmp_path / "one"), batch_id="all")
    run_crawl_batch(spark, str(tmp_path / "early"), str(tmp_path / "two"), batch_id="b1")
    run_crawl_batch(spark, str(tmp_path / "late"), str(tmp_path / "two"), batch_id="b2")

    def rows(out, read):
        return sorted(map(repr, read(str(tmp_path / out)).collect()))

    def sessions(out):
        return current_snapshot(spark, f"{out}/sessions").drop("is_new")

    def jars(out):
        return current_snapshot(spark, f"{out}/cookies")

    def sent(out):
        return spark.read.parquet(f"{out}/cookies_sent").select("rid", "cookie_header")

    for read in (sessions, jars, sent):
        assert rows("one", read) == rows("two", read) != []
    headers = spark.read.parquet(f"{tmp_path}/two/cookies_sent").where("cookie_header is not null")
    assert headers.where("batch = 'b2'").count() > 0


def test_bad_rules_stop_before_requests(spark, sf001, tmp_path):
    data = tmp_path / "data"
    os.makedirs(data)
    for name in os.listdir(sf001):
        if name != "intercept_rules.parquet":
            os.symlink(os.path.join(sf001, name), data / name)
    # A made-up broken rule for the test.
    spark.createDataFrame(
        [(1, "broken", "(unclosed", None, False, 403, {}, b"")],
        "priority int, name string, url_regex string, methods array<string>, negate boolean, status_code int, "
        "response_headers map<string,array<string>>, response_body binary",
    ).write.parquet(str(data / "intercept_rules.parquet"))
    with pytest.raises(InvalidRulesError):
        run_crawl_batch(spark, str(data), str(tmp_path / "out"), batch_id="b")


def test_ingest_and_records_written(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    run_ingest(spark, odd, out)
    good = spark.read.parquet(f"{out}/requests")
    bad = spark.read.parquet(f"{out}/quarantine")
    assert good.count() + bad.count() == spark.read.parquet(f"{odd}/crawl_requests.parquet").select("rid").distinct().count()
    assert bad.where("valid").count() == 0 and bad.count() > 0
    run_page_records(spark, odd, out)
    assert spark.read.json(f"{out}/records").count() > 0
