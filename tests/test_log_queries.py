"""Log queries against reference SQL run in DuckDB, plus hand-written cases."""

import pytest
from pyspark.sql import functions as F

from crawlframe.operators import logquery as lq
from crawlframe.plans import log as jobs

from oracle import assert_same, duck

SQL_JOBS = [
    (jobs.classify_status, jobs.CLASSIFY_STATUS_SQL),
    (jobs.filter_log_size, jobs.FILTER_LOG_SIZE_SQL),
    (jobs.filter_log_time, jobs.FILTER_LOG_TIME_SQL),
    (jobs.filter_log_url, jobs.FILTER_LOG_URL_SQL),
    (jobs.filter_log_status_code, jobs.FILTER_LOG_STATUS_CODE_SQL),
    (jobs.filter_log_gid, jobs.FILTER_LOG_GID_SQL),
    (jobs.filter_log_session, jobs.FILTER_LOG_SESSION_SQL),
    (jobs.filter_log_cache, jobs.FILTER_LOG_CACHE_SQL),
    (jobs.filter_log_method, jobs.FILTER_LOG_METHOD_SQL),
    (jobs.filter_log_combined, jobs.FILTER_LOG_COMBINED_SQL),
    (jobs.page_log, jobs.PAGE_LOG_SQL),
    (jobs.outcome_by_session, jobs.OUTCOME_BY_SESSION_SQL),
    (jobs.outcome_by_status_method, jobs.OUTCOME_BY_STATUS_METHOD_SQL),
    (jobs.daily_hit_ratio, jobs.DAILY_HIT_RATIO_SQL),
    (jobs.top_failing_urls, jobs.TOP_FAILING_URLS_SQL),
    (jobs.gid_history, jobs.GID_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_log_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_classify_cases(spark):
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate([199, 200, 399, 400, 404, 500, None])],
                               "rid string, status_code int")
    got = [r["status_class"] for r in lq.classify(df).orderBy("rid").collect()]
    assert got == ["failure", "success", "success", "failure", "success", "failure", "no_response"]


def test_not_code_drops_nulls(spark):
    df = spark.createDataFrame([("a", 200), ("b", 500), ("c", None)], "rid string, status_code int")
    assert [r["rid"] for r in lq.filter_log(df, code="!200").collect()] == ["b"]


def test_bad_arguments_raise(spark):
    df = spark.createDataFrame([("a", 200)], "rid string, status_code int")
    for kwargs in ({"code": "!x"}, {"size_from": "1.5"}, {"time_from": "yesterday"}):
        with pytest.raises(ValueError):
            lq.filter_log(df, **kwargs)
    with pytest.raises(ValueError):
        lq.page_log(df, start_after="a", end_before="b")


def test_filters_intersect(spark, sf001):
    log = spark.read.parquet(f"{sf001}/legacy_log.parquet")
    both = lq.filter_log(log, method="GET", hit=False).select("rid")
    one = lq.filter_log(log, method="GET").select("rid").intersect(lq.filter_log(log, hit=False).select("rid"))
    assert sorted(both.collect()) == sorted(one.collect())
    assert lq.filter_log(log).count() == log.count()


def test_pages_cover_log_once(spark):
    rows = [(f"r{i:04d}",) for i in range(250)]
    log = spark.createDataFrame(rows, "rid string")
    seen, pages, cursor = [], [], None
    while True:
        page = lq.page_log(log, n=100, end_before=cursor).orderBy("position").collect()
        pages.append([r["rid"] for r in page])
        seen += pages[-1]
        cursor = page[-1]["older_cursor"]
        if cursor is None:
            break
    assert [len(p) for p in pages] == [100, 100, 50]
    assert sorted(seen) == sorted(r[0] for r in rows)
    back = lq.page_log(log, n=100, start_after=pages[2][0]).orderBy("position").collect()
    assert [r["rid"] for r in back] == pages[1]
    assert back[0]["newer_cursor"] == pages[1][0]


def test_listing_cases(spark):
    df = spark.createDataFrame(
        [("a", 200, "GET", "http://u:p@h.example:81/a/b?x=1", "h.example-abcdef12", None, True, 1125, 0),
         ("b", None, "GET", "http://h.example:81/a/", "h-ab", "s", False, 999999, 1_700_000_000_999_999_999)],
        "rid string, status_code int, method string, url string, gid string, session_id string, "
        "cache_hit boolean, content_length long, ts_ns long",
    )
    rows = {r["rid"]: r for r in lq.log_listing(df).collect()}
    assert rows["a"]["name"] == "b?x=1" and rows["a"]["short_gid"] == "abcde"
    assert rows["a"]["size_text"] == "1.13 kB" and rows["a"]["cache_tag"] == "HIT"
    assert rows["b"]["name"] == "h.example:81" and rows["b"]["short_gid"] == "ab"
    assert rows["b"]["size_text"] == "1000.00 kB" and rows["b"]["time_text"] == "2023-11-14 22:13:20"


def test_size_text_ladder(spark):
    from crawlframe.functions.formatting import size_text
    vals = [-1, 999, 1000, 1125, 999999, 1000000, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, n long")
    got = [r[0] for r in df.orderBy("i").select(size_text(F.col("n"))).collect()]
    assert got == ["-1 B", "999 B", "1.00 kB", "1.13 kB", "1000.00 kB", "1.00 MB", ""]


def test_decode_tolerates_bad_json(spark):
    # Made up for the test: truncated JSON blobs and a proxy URL with an invented password.
    df = spark.createDataFrame(
        [("a", 1, None, "{bad", "null", None, "[1"), ("b", 2, '{"X": ["1"]}', '{"UaType": "mobile"}',
          '{"ProxyURL": "http://u:pw@p.example:8080", "CreatedAt": "2026-02-21T12:17:39Z"}', None, '["gzip"]')],
        "rid string, ts_ns long, request_headers string, config string, session string, "
        "response_headers string, transfer_encoding string",
    )
    rows = {r["rid"]: r for r in lq.decode_log(df).collect()}
    assert rows["a"]["request_headers"] == {} and rows["a"]["ua_type"] == "" and rows["a"]["proxy_host"] is None
    assert rows["a"]["transfer_encoding"] == [] and rows["a"]["sticky_cookies"] is False
    assert rows["b"]["request_headers"] == {"X": ["1"]} and rows["b"]["ua_type"] == "mobile"
    assert rows["b"]["proxy_host"] == "p.example" and rows["b"]["transfer_encoding"] == ["gzip"]
