"""Jobs over the exported request log (``legacy_log``).

Each job has reference SQL beside it where its result can be stated in
SQL; the tests run that SQL in DuckDB over the same Parquet tables and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import logquery as lq
from crawlframe.operators import triage
from crawlframe.plans.context import Crawl
from crawlframe.sizing import spread

# Parameters of the standing log views.
SIZE_RANGE = (10000, 50000)
TIME_RANGE = ("2026-03-10T00:00:00Z", "2026-03-11T12:00:00+00:00")
URL_TEXT = "stock?region=all"
CODE_FILTER = "!404"
HOT_GID = "api.harbor-goods.example-7c1e09d4b2a84f6e93d05a1c8b7f2e64"
MAIN_SESSION = "login-main"
PAGE_SIZE = 100
PAGE_START_RANK = 250


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Crawl(spark, data_dir).table("legacy_log")


def decode_legacy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    log = lq.decode_log(spread(_log(spark, data_dir)))
    return log.select(
        "rid", "ts", "date", "request_headers", "response_headers", "transfer_encoding",
        "ua_type", "sticky_cookies", "max_age_text", "proxy_host", "session_created_at",
    )


DECODE_LEGACY_LOG_SQL = r"""
WITH d AS (
  SELECT *, trim(try(json_extract_string(session, '$.ProxyURL'))) AS u,
         try(json_extract_string(session, '$.CreatedAt')) AS created
  FROM legacy_log)
SELECT rid, make_timestamp(ts_ns // 1000) AS ts, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS date,
  coalesce(try(CAST(json(request_headers) AS MAP(VARCHAR, VARCHAR[]))), CAST(MAP() AS MAP(VARCHAR, VARCHAR[]))) AS request_headers,
  coalesce(try(CAST(json(response_headers) AS MAP(VARCHAR, VARCHAR[]))), CAST(MAP() AS MAP(VARCHAR, VARCHAR[]))) AS response_headers,
  coalesce(try(CAST(json(transfer_encoding) AS VARCHAR[])), []::VARCHAR[]) AS transfer_encoding,
  coalesce(try(json_extract_string(config, '$.UaType')), '') AS ua_type,
  coalesce(try(CAST(json_extract(config, '$.StickyCookies') AS BOOLEAN)), false) AS sticky_cookies,
  coalesce(try(json_extract_string(config, '$.CacheFreshness')), '') AS max_age_text,
  CASE WHEN u IS NOT NULL AND (regexp_matches(u, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$')
          AND NOT regexp_matches(regexp_replace(u, '\?[^#]*', ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')) THEN nullif(regexp_extract(regexp_extract(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^(?:.*@)?(.*)$', 1), '^(\[[^\]]*\]|[^:]*)', 1), '') END AS proxy_host,
  CASE WHEN regexp_full_match(created, '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})')
       THEN CAST(try_cast(upper(created) AS TIMESTAMPTZ) AS TIMESTAMP) END AS session_created_at
FROM d
"""


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return lq.classify(_log(spark, data_dir))


CLASSIFY_STATUS_SQL = """
SELECT rid, status_code,
       CASE WHEN status_code IS NULL THEN 'no_response'
            WHEN status_code BETWEEN 200 AND 399 OR status_code = 404 THEN 'success'
            ELSE 'failure' END AS status_class
FROM legacy_log
"""


def filter_log_size(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = SIZE_RANGE
    return lq.filter_log(_log(spark, data_dir), size_from=lo, size_to=hi).select("rid", "content_length")


FILTER_LOG_SIZE_SQL = "SELECT rid, content_length FROM legacy_log WHERE content_length BETWEEN 10000 AND 50000"


def filter_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = TIME_RANGE
    return lq.filter_log(_log(spark, data_dir), time_from=lo, time_to=hi).select("rid", "ts_ns")


FILTER_LOG_TIME_SQL = """
SELECT rid, ts_ns FROM legacy_log
WHERE ts_ns BETWEEN epoch_ns(TIMESTAMPTZ '2026-03-10 00:00:00+00') AND epoch_ns(TIMESTAMPTZ '2026-03-11 12:00:00+00')
"""


def filter_log_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return lq.filter_log(_log(spark, data_dir), url=URL_TEXT).select("rid", "url")


FILTER_LOG_URL_SQL = "SELECT rid, url FROM legacy_log WHERE strpos(url, 'stock?region=all') > 0"


def filter_log_status_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return lq.filter_log(_log(spark, data_dir), code=CODE_FILTER).select("rid", "status_code")


FILTER_LOG_STATUS_CODE_SQL = "SELECT rid, status_code FROM legacy_log WHERE status_code <> 404"


def filter_log_gid(spark: SparkSession, data_dir: str) -> DataFrame:
    return lq.filter_log(_log(spark, data_dir), gid=HOT_GID).select("rid", "gid")


FILTER_LOG_GID_SQL = (
    "SELECT rid, gid FROM legacy_log WHERE gid = 'api.harbor-goods.example-7c1e09d4b2a84f6e93d05a1c8b7f2e64'"
)


def filter_log_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return lq.filter_log(_log(spark, data_dir), session_id=MAIN_SESSION).select("rid", "session_id")


FILTER_LOG_SESSION_SQL = "SELECT rid, session_id FROM legacy_log WHERE session_id = 'login-main'"


def filter_log_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return lq.filter_log(_log(spark, data_dir), hit=True).select("rid", "cache_hit")


FILTER_LOG_CACHE_SQL = "SELECT rid, cache_hit FROM legacy_log WHERE cache_hit"


def filter_log_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return lq.filter_log(_log(spark, data_dir), method="POST").select("rid", "method")


FILTER_LOG_METHOD_SQL = "SELECT rid, method FROM legacy_log WHERE method = 'POST'"


def filter_log_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    log = lq.filter_log(
        _log(spark, data_dir),
        method="GET",
        session_id=MAIN_SESSION,
        hit=False,
        code="!200",
        size_from=1,
        time_from="2026-03-05T00:00:00Z",
    )
    return log.select("rid", "ts_ns", "method", "session_id", "cache_hit", "status_code", "content_length")


FILTER_LOG_COMBINED_SQL = """
SELECT rid, ts_ns, method, session_id, cache_hit, status_code, content_length FROM legacy_log
WHERE method = 'GET' AND session_id = 'login-main' AND cache_hit = false AND status_code <> 200
  AND content_length >= 1 AND ts_ns >= epoch_ns(TIMESTAMPTZ '2026-03-05 00:00:00+00')
"""


def _rid_at_rank(log: DataFrame, rank: int) -> str | None:
    """The rid ranked ``rank``-th newest (a top-k, not a full sort)."""
    rows = log.select("rid").orderBy(F.desc("rid")).limit(rank).orderBy(F.asc("rid")).limit(1).collect()
    return rows[0]["rid"] if rows else None


def page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    cursor = _rid_at_rank(log, PAGE_START_RANK)
    page = lq.page_log(log, n=PAGE_SIZE, end_before=cursor)
    return page.select("position", "rid", "older_cursor", "newer_cursor")


PAGE_LOG_SQL = """
WITH ranked AS (SELECT rid, row_number() OVER (ORDER BY rid DESC) AS rn FROM legacy_log),
cursor AS (SELECT rid AS c FROM ranked WHERE rn = 250),
page AS (
  SELECT rid, row_number() OVER (ORDER BY rid DESC) AS position
  FROM legacy_log WHERE rid < (SELECT c FROM cursor) ORDER BY rid DESC LIMIT 100
),
b AS (SELECT min(rid) AS plo, max(rid) AS phi FROM page),
g AS (SELECT min(rid) AS glo, max(rid) AS ghi FROM legacy_log)
SELECT CAST(position AS INTEGER) AS position, rid,
       CASE WHEN glo < plo THEN plo END AS older_cursor,
       CASE WHEN ghi > phi THEN phi END AS newer_cursor
FROM page, b, g
"""


def get_log_items(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    chosen = lq.filter_log(log, session_id=MAIN_SESSION, hit=False).select("rid")
    items = lq.get_items(log, chosen)
    return items.select(
        "rid", "ts", "gid", "session_id", "method", "url", "request_headers", "status_code",
        "response_headers", "ua_type", "proxy_host",
    )


def log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return lq.log_listing(spread(_log(spark, data_dir)))


LOG_LISTING_SQL = r"""
WITH p AS (
  SELECT *,
    regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$') AS m,
    regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$')
      AND NOT regexp_matches(regexp_replace(url, '\?[^#]*', ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') AS ok,
    regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(.*)$', 1) AS rel,
    regexp_extract(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^(?:.*@)?(.*)$', 1) AS hostport,
    CASE WHEN content_length >= 1000000000000000000 THEN 6 WHEN content_length >= 1000000000000000 THEN 5
         WHEN content_length >= 1000000000000 THEN 4 WHEN content_length >= 1000000000 THEN 3
         WHEN content_length >= 1000000 THEN 2 WHEN content_length >= 1000 THEN 1 ELSE 0 END AS e
  FROM legacy_log),
q AS (
  SELECT *,
    CASE WHEN NOT ok THEN '' WHEN regexp_extract(rel, '[^/]*$') = '' THEN '/' ELSE regexp_extract(rel, '[^/]*$') END AS seg,
    CASE WHEN e > 0 THEN (content_length::HUGEINT + (10::HUGEINT ** (3 * e - 2))::HUGEINT // 2)
                         // (10::HUGEINT ** (3 * e - 2))::HUGEINT END AS h
  FROM p)
SELECT rid, status_code, method,
  substring(CASE WHEN seg IN ('/', '') THEN CASE WHEN m THEN hostport ELSE '' END ELSE seg END, 1, 120) AS name,
  substring(regexp_extract(gid, '-([A-Za-z0-9]+)$', 1), 1, 5) AS short_gid,
  session_id,
  CASE WHEN cache_hit THEN 'HIT' ELSE 'MISS' END AS cache_tag,
  CASE WHEN content_length IS NULL THEN '' WHEN e = 0 THEN content_length::VARCHAR || ' B'
       ELSE (h // 100)::VARCHAR || '.' || lpad((h % 100)::VARCHAR, 2, '0') || ' '
            || ['kB', 'MB', 'GB', 'TB', 'PB', 'EB'][e] END AS size_text,
  strftime(make_timestamp(ts_ns // 1000), '%Y-%m-%d %H:%M:%S') AS time_text
FROM q
"""


def browse_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page of failed GET rows as listing lines, newest first."""
    log = lq.filter_log(_log(spark, data_dir), method="GET", code="!200")
    page = lq.page_log(log, n=PAGE_SIZE)
    return page.select("position", *lq.listing_columns(), "older_cursor")


BROWSE_REQUEST_LOG_SQL = r"""
WITH page AS (
WITH p0 AS (
  SELECT *,
    regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$') AS m,
    regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$')
      AND NOT regexp_matches(regexp_replace(url, '\?[^#]*', ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') AS ok,
    regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(.*)$', 1) AS rel,
    regexp_extract(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^(?:.*@)?(.*)$', 1) AS hostport,
    CASE WHEN content_length >= 1000000000000000000 THEN 6 WHEN content_length >= 1000000000000000 THEN 5
         WHEN content_length >= 1000000000000 THEN 4 WHEN content_length >= 1000000000 THEN 3
         WHEN content_length >= 1000000 THEN 2 WHEN content_length >= 1000 THEN 1 ELSE 0 END AS e
  FROM legacy_log WHERE method = 'GET' AND status_code <> 200),
q AS (
  SELECT *,
    CASE WHEN NOT ok THEN '' WHEN regexp_extract(rel, '[^/]*$') = '' THEN '/' ELSE regexp_extract(rel, '[^/]*$') END AS seg,
    CASE WHEN e > 0 THEN (content_length::HUGEINT + (10::HUGEINT ** (3 * e - 2))::HUGEINT // 2)
                         // (10::HUGEINT ** (3 * e - 2))::HUGEINT END AS h
  FROM p0)
SELECT rid, status_code, method,
  substring(CASE WHEN seg IN ('/', '') THEN CASE WHEN m THEN hostport ELSE '' END ELSE seg END, 1, 120) AS name,
  substring(regexp_extract(gid, '-([A-Za-z0-9]+)$', 1), 1, 5) AS short_gid,
  session_id,
  CASE WHEN cache_hit THEN 'HIT' ELSE 'MISS' END AS cache_tag,
  CASE WHEN content_length IS NULL THEN '' WHEN e = 0 THEN content_length::VARCHAR || ' B'
       ELSE (h // 100)::VARCHAR || '.' || lpad((h % 100)::VARCHAR, 2, '0') || ' '
            || ['kB', 'MB', 'GB', 'TB', 'PB', 'EB'][e] END AS size_text,
  strftime(make_timestamp(ts_ns // 1000), '%Y-%m-%d %H:%M:%S') AS time_text,
  row_number() OVER (ORDER BY rid DESC) AS position,
  count(*) OVER () AS matching
FROM q
QUALIFY position <= 100
)
SELECT CAST(position AS INTEGER) AS position, rid, status_code, method, name, short_gid, session_id, cache_tag,
       size_text, time_text,
       CASE WHEN matching > 100 THEN (SELECT rid FROM page WHERE position = 100) END AS older_cursor
FROM page
"""


def url_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.url_dimension(_log(spark, data_dir))


URL_DIMENSION_SQL = r"""
WITH u AS (SELECT url, count(*) AS requests FROM legacy_log GROUP BY url),
p AS (SELECT url, requests,
        regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$')
          AND NOT regexp_matches(regexp_replace(url, '\?[^#]*', ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') AS ok,
        regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) AS auth,
        regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(.*)$', 1) AS rel,
        url_decode(replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), '+', '%2B')) AS path
      FROM u)
SELECT url,
  CASE WHEN ok THEN regexp_extract(regexp_extract(auth, '^(?:.*@)?(.*)$', 1), '^(\[[^\]]*\]|[^:]*)', 1) ELSE '' END AS host,
  CASE WHEN ok THEN rel ELSE '' END AS relative,
  CASE WHEN NOT ok THEN '' WHEN path = '' THEN '.' WHEN regexp_replace(path, '/+$', '') = '' THEN '/'
       ELSE regexp_extract(regexp_replace(path, '/+$', ''), '[^/]*$') END AS basepath,
  CASE WHEN NOT ok THEN '' WHEN regexp_extract(rel, '[^/]*$') = '' THEN '/' ELSE regexp_extract(rel, '[^/]*$') END AS last_segment,
  requests
FROM p
"""


def outcome_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.outcome_by_host(_log(spark, data_dir))


OUTCOME_BY_HOST_SQL = r"""
WITH h AS (
  SELECT *, CASE WHEN regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$')
                  AND NOT regexp_matches(regexp_replace(url, '\?[^#]*', ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
             THEN lower(regexp_extract(regexp_extract(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1),
                                                      '^(?:.*@)?(.*)$', 1), '^(\[[^\]]*\]|[^:]*)', 1))
             ELSE '' END AS host
  FROM legacy_log)
SELECT host, count(*) AS requests,
       count(*) FILTER (WHERE status_code IS NOT NULL AND NOT (status_code BETWEEN 200 AND 399 OR status_code = 404)) AS failures,
       count(*) FILTER (WHERE status_code IS NULL) AS no_response, count(*) FILTER (WHERE cache_hit) AS hits,
       coalesce(sum(content_length) FILTER (WHERE content_length > 0), 0) AS bytes, count(DISTINCT gid) AS gids
FROM h GROUP BY host
"""


def outcome_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.outcome_by_session(_log(spark, data_dir))


OUTCOME_BY_SESSION_SQL = """
SELECT instance, session_id, count(*) AS requests,
       count(*) FILTER (WHERE status_code IS NOT NULL AND NOT (status_code BETWEEN 200 AND 399 OR status_code = 404)) AS failures,
       count(*) FILTER (WHERE cache_hit) AS hits,
       min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns, count(DISTINCT url) AS distinct_urls
FROM legacy_log WHERE session_id IS NOT NULL GROUP BY instance, session_id
"""


def outcome_by_status_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.outcome_by_status_method(_log(spark, data_dir))


OUTCOME_BY_STATUS_METHOD_SQL = """
SELECT instance, method, status_code, count(*) AS requests, count(*) FILTER (WHERE cache_hit) AS hits,
       count(DISTINCT gid) AS gids
FROM legacy_log GROUP BY instance, method, status_code
"""


def daily_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.daily_hit_ratio(_log(spark, data_dir))


DAILY_HIT_RATIO_SQL = """
SELECT instance, CAST(make_timestamp(ts_ns // 1000) AS DATE) AS date, count(*) AS logged,
       count(*) FILTER (WHERE cache_hit) AS hits,
       (count(*) FILTER (WHERE cache_hit))::DOUBLE / count(*) AS hit_ratio
FROM legacy_log GROUP BY 1, 2
"""


def top_failing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.top_failing_urls(_log(spark, data_dir))


TOP_FAILING_URLS_SQL = """
WITH per_url AS (
  SELECT url, count(*) FILTER (WHERE status_code IS NOT NULL AND NOT (status_code BETWEEN 200 AND 399 OR status_code = 404)) AS failures,
         count(*) AS requests
  FROM legacy_log GROUP BY url
)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, url ASC) AS INTEGER) AS rank, url, failures, requests
FROM per_url WHERE failures > 0 ORDER BY failures DESC, url ASC LIMIT 20
"""


def gid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.gid_history(_log(spark, data_dir))


GID_HISTORY_SQL = """
SELECT instance, gid, count(*) AS occurrences, count(*) FILTER (WHERE cache_hit) AS hits,
       min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns, count(DISTINCT session_id) AS sessions,
       first(status_code ORDER BY ts_ns DESC, rid DESC) AS last_status
FROM legacy_log GROUP BY instance, gid
"""


PROXY_HEALTH_REPORT_SQL = r"""
WITH d AS (SELECT *, trim(try(json_extract_string(session, '$.ProxyURL'))) AS u FROM legacy_log),
h AS (SELECT *, CASE WHEN (regexp_matches(u, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$')
          AND NOT regexp_matches(regexp_replace(u, '\?[^#]*', ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')) THEN regexp_extract(regexp_extract(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^(?:.*@)?(.*)$', 1), '^(\[[^\]]*\]|[^:]*)', 1) ELSE '' END AS proxy_host FROM d
      WHERE u IS NOT NULL)
SELECT proxy_host, count(*) AS requests,
       count(*) FILTER (WHERE status_code IS NOT NULL AND NOT (status_code BETWEEN 200 AND 399 OR status_code = 404)) AS failures,
       count(*) FILTER (WHERE status_code IS NULL) AS no_response, count(DISTINCT session_id) AS sessions
FROM h WHERE proxy_host <> '' GROUP BY proxy_host
"""


def proxy_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = lq.decode_log(_log(spark, data_dir), ["proxy_host"])
    return triage.proxy_health(decoded)
