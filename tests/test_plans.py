"""Physical plans: pushed filters, pruned columns, top-k pages, broadcasts, narrow shuffles."""

from crawlframe.operators import logquery as lq
from crawlframe.plans import log as log_jobs
from crawlframe.plans.context import Crawl


def plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_log_filters_reach_the_scan(spark, sf001):
    text = plan(spark, log_jobs.filter_log_combined(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    for column in ("method", "session_id", "cache_hit", "status_code", "content_length", "ts_ns"):
        assert column in pushed
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "request_headers" not in read and "session:" not in read


def test_pages_are_top_k(spark, sf001):
    log = spark.read.parquet(f"{sf001}/legacy_log.parquet")
    assert "TakeOrderedAndProject" in plan(spark, lq.page_log(log, n=100, end_before="01KZ"))
    text = plan(spark, log_jobs.page_log(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<rid:string>" in text


def test_settings_broadcast_and_narrow_freshness_shuffle(spark, sf001):
    crawl = Crawl(spark, sf001)
    text = plan(spark, crawl.prepared())
    assert "BroadcastHashJoin" in text
    routed_text = plan(spark, crawl.routed(crawl.table("crawl_requests")))
    exchanges = [line for line in routed_text.splitlines() if line.strip().startswith("Output") or "Exchange" in line]
    assert "MapInArrow" in routed_text
    for line in routed_text.splitlines():
        if line.startswith("Input [") or line.startswith("Output ["):
            assert "body" not in line.replace("response_body", "") and "headers" not in line.replace("response_headers", "")
    assert exchanges


def test_listing_reads_only_needed_columns(spark, sf001):
    text = plan(spark, log_jobs.log_listing(spark, sf001))
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "config" not in read and "request_headers" not in read
