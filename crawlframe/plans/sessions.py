"""Session jobs: proxies, user agents, sticky sessions, cookies and outbound requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.formatting import utc_date
from crawlframe.functions.urls import host_key
from crawlframe.operators import sessions as sess
from crawlframe.operators.outbound import outbound_requests as outbound_of
from crawlframe.operators.pools import proxy_pool
from crawlframe.plans.context import Crawl


def attempts(crawl: Crawl, routed: DataFrame | None = None) -> DataFrame:
    """Fetched and no_response rows of the routed crawl."""
    routed = crawl.routed() if routed is None else routed
    return routed.where(F.col("outcome").isin("fetched", "no_response"))


def assigned(crawl: Crawl, routed: DataFrame | None = None) -> DataFrame:
    """Fetch attempts with their proxy and user agent."""
    known = crawl.known_sessions
    rows = sess.assign_proxy(attempts(crawl, routed), known, crawl.proxies, crawl.pool_size)
    return sess.assign_user_agent(rows, known, crawl.agents)


def load_proxy_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    crawl = Crawl(spark, data_dir)
    return proxy_pool(crawl.table("proxy_lines"), require_non_empty=True)


LOAD_PROXY_POOL_SQL = r"""
WITH t AS (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS u FROM proxy_lines)
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS slot, u AS proxy_url,
       CASE WHEN (regexp_matches(u, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$')
          AND NOT regexp_matches(regexp_replace(u, '\?[^#]*', ''), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')) THEN nullif(regexp_extract(regexp_extract(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^(?:.*@)?(.*)$', 1), '^(\[[^\]]*\]|[^:]*)', 1), '') END AS proxy_host
FROM t WHERE u <> ''
"""


def assign_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    crawl = Crawl(spark, data_dir)
    return sess.assign_proxy(
        attempts(crawl), crawl.known_sessions, crawl.proxies, crawl.pool_size
    ).select("rid", "proxy_url")


def assign_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    crawl = Crawl(spark, data_dir)
    rows = sess.assign_user_agent(attempts(crawl), crawl.known_sessions, crawl.agents)
    return rows.select("rid", "user_agent", "error")


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    crawl = Crawl(spark, data_dir)
    return sess.build_sessions(assigned(crawl), crawl.known_sessions)


def session_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose fetches used more than one proxy or user agent."""
    crawl = Crawl(spark, data_dir)
    rows = assigned(crawl).where(F.col("sessions_enabled") & F.col("session_id").isNotNull())
    per = rows.groupBy("instance", "session_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("proxy_url").alias("proxies"),
        F.countDistinct("user_agent").alias("agents"),
    )
    return per.where((F.col("proxies") > 1) | (F.col("agents") > 1))


def session_proxy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and day, the share of logged fetches whose proxy differs from the session's first proxy.

    The proxies are those that the log recorded, not picked anew, so a pool
    that changed under a running session shows.
    """
    log = Crawl(spark, data_dir).table("legacy_log").where(~F.col("cache_hit"))
    return sess.proxy_drift(
        log.select(
            "rid", "instance", F.nullif("session_id", F.lit("")).alias("session_id"),
            F.timestamp_micros(F.floor(F.col("ts_ns") / 1000).cast("long")).alias("ts"),
            F.nullif(F.get_json_object("session", "$.ProxyURL"), F.lit("")).alias("proxy_url"),
            F.lit(True).alias("sessions_enabled"),
        )
    )


def _with_responses(crawl: Crawl, rows: DataFrame) -> DataFrame:
    resp = crawl.table("crawl_responses").select("rid", "response_headers").dropDuplicates(["rid"])
    return rows.join(resp, "rid", "left").withColumn("url_host", host_key(F.col("host")))


def _sticky(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("session_id").isNotNull() & F.col("sessions_enabled") & F.col("sticky_cookies"))


def jars_after(crawl: Crawl, routed: DataFrame | None = None, jars: DataFrame | None = None) -> DataFrame:
    """The cookies that sessions hold after the crawl, given those in ``jars`` before it."""
    routed = crawl.routed() if routed is None else routed
    writes = sess.cookie_writes(_with_responses(crawl, _sticky(routed.where(F.col("outcome") == "fetched"))))
    if jars is not None:
        writes = writes.unionByName(sess.writes_of_jars(jars))
    return sess.cookie_jars(writes, sess.now_of(crawl.table("crawl_requests")))


def cookie_jars(spark: SparkSession, data_dir: str) -> DataFrame:
    return jars_after(Crawl(spark, data_dir))


def cookies_of(crawl: Crawl, routed: DataFrame | None = None, jars: DataFrame | None = None) -> DataFrame:
    """The Cookie header of each fetch attempt; ``jars`` holds the cookies kept from earlier crawls."""
    return sess.attach_cookies(_with_responses(crawl, _sticky(attempts(crawl, routed))), jars)


def attach_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookies_of(Crawl(spark, data_dir))


def outbound_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request sent for each fetch attempt."""
    return outbound_rows(Crawl(spark, data_dir))


def outbound_rows(crawl: Crawl, rids: DataFrame | None = None) -> DataFrame:
    """The requests sent for all fetch attempts, or for those among ``rids``.

    Headers and bodies are joined back last, and only those of fetch attempts
    are looked at.
    """
    rows = assigned(crawl)
    if rids is not None:
        rows = rows.join(rids, "rid", "left_semi")
    cookies = cookies_of(crawl)
    wide = (
        crawl.table("crawl_requests").select("rid", "headers", "body")
        .join(attempts(crawl).select("rid") if rids is None else rids, "rid", "left_semi")
        .dropDuplicates(["rid"])
    )
    full = rows.select("rid", "method", "url", "force_ua", "user_agent").join(cookies, "rid", "left").join(wide, "rid")
    return outbound_of(full)


def write_request_log_rows(
    crawl: Crawl, routed: DataFrame | None = None, store: DataFrame | None = None
) -> DataFrame:
    """Log rows: hits and fetch attempts of log-enabled instances, with identity and served size.

    ``store`` is the table of earlier responses that the routing started from;
    it gives the sizes of hits that this crawl did not fetch.
    """
    routed = crawl.routed() if routed is None else routed
    logged = routed.where(F.col("log_enabled") & F.col("outcome").isin("hit", "fetched", "no_response"))
    fetches = assigned(crawl, logged).select("rid", "proxy_url", "user_agent")
    sizes = crawl.table("crawl_responses").select(F.col("rid").alias("server"), "content_length")
    if store is not None:
        sizes = sizes.unionByName(store.select(F.col("stored_rid").alias("server"), "content_length"))
    # Unanswered requests get keys of their own, so that they spread over the tasks.
    server = F.coalesce("served_by_rid", F.concat(F.lit("unanswered "), "rid"))
    rows = (
        logged.join(fetches, "rid", "left")
        .withColumn("server", server)
        .join(sizes.dropDuplicates(["server"]), "server", "left")
    )
    return rows.select(
        "rid", "instance", utc_date(F.col("ts")).alias("date"), "ts", "gid",
        (F.col("outcome") == "hit").alias("cache_hit"), "session_id", "method", "url",
        "proxy_url", "user_agent", "status_code", "content_length",
    )


def write_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_request_log_rows(Crawl(spark, data_dir))
