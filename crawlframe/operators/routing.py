"""Routing: answer every captured request by a stub rule, the cache or a fetch.

The plan runs per-request work first, while rows are still spread as they
were read: settings (broadcast join with the small settings table), the
fingerprint and the winning rule (one compiled expression). Only narrow
columns are then shuffled: once by ``rid`` to drop repeated deliveries and
attach the response status, and once by key for the freshness scan.
Bodies never enter a shuffle here; they are joined back by ``rid`` last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.headers import empty_headers
from crawlframe.operators.config import resolve_config, with_urls
from crawlframe.operators.freshness import dedupe_fresh
from crawlframe.operators.identity import with_fingerprint
from crawlframe.operators.rules import Rule, rule_status, winning_priority
from crawlframe.operators.sessions import caller_user_agent
from crawlframe.sizing import spread

# Narrow request columns carried through routing.
ROUTE_COLUMNS = (
    "rid", "instance", "ts", "gid", "method", "url", "host",
    "force_ua", "ua_type", "use_proxy", "session_id", "sticky_cookies", "sticky_ua",
    "max_age_s", "serve_failures",
    "cache_enabled", "sessions_enabled", "interceptions_enabled", "log_enabled", "caller_ua",
)

ROUTED_COLUMNS = (
    "rid", "instance", "ts", "gid", "outcome", "served_by_rid", "rule_priority", "status_code",
)


def prepare_requests(requests: DataFrame, settings: DataFrame, use_proxy: bool, rules: list[Rule]) -> DataFrame:
    """Per-request work that needs no shuffle: URL, settings, GID and winning rule."""
    df = with_urls(spread(requests))
    df = resolve_config(df, settings, use_proxy)
    df = with_fingerprint(df)
    df = df.withColumn("caller_ua", caller_user_agent(F.coalesce(F.col("headers"), empty_headers())))
    prio = winning_priority(rules, F.col("url"), F.col("method"))
    return df.select(*ROUTE_COLUMNS, prio.alias("matched_priority"))


def unique_responses(responses: DataFrame, *extra: str) -> DataFrame:
    """Narrow response columns, one row per ``rid`` (repeated deliveries are exact copies)."""
    cols = list(dict.fromkeys(["rid", "status_code", "response_ts", *extra]))
    return responses.select(*cols).dropDuplicates(["rid"])


def attach_status(prepared: DataFrame, responses: DataFrame) -> DataFrame:
    """Collapse repeated requests and attach whether and how the origin answered."""
    req = prepared.dropDuplicates(["rid"])
    resp = unique_responses(responses).select(
        "rid", F.col("status_code").alias("response_status"), "response_ts"
    )
    return req.join(resp, "rid", "left").withColumn("has_response", F.col("response_ts").isNotNull())


def route_prepared(joined: DataFrame, rules: list[Rule], seeds: DataFrame | None = None) -> DataFrame:
    """Route requests that carry settings, GID, matched rule and response status.

    Outcomes: 'intercepted' (interceptions on and a rule matches), else with
    the cache on 'hit', 'fetched' or 'no_response' from the freshness scan,
    else 'fetched' or 'no_response' by whether a response exists.
    """
    intercepted = F.col("interceptions_enabled") & F.col("matched_priority").isNotNull()
    rest_cols = list(ROUTE_COLUMNS)

    stubbed = joined.where(intercepted).select(
        *rest_cols,
        F.lit("intercepted").alias("outcome"),
        F.lit(None).cast("string").alias("served_by_rid"),
        F.col("matched_priority").alias("rule_priority"),
        rule_status(rules, F.col("matched_priority")).alias("status_code"),
        F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("timestamp").alias("served_at"),
    )
    passed = joined.where(~intercepted)
    uncached = passed.where(~F.col("cache_enabled")).select(
        *rest_cols,
        F.when(F.col("has_response"), F.lit("fetched")).otherwise(F.lit("no_response")).alias("outcome"),
        F.when(F.col("has_response"), F.col("rid")).alias("served_by_rid"),
        F.lit(None).cast("int").alias("rule_priority"),
        F.col("response_status").alias("status_code"),
        F.lit(None).cast("string").alias("reason"),
        F.when(F.col("has_response"), F.col("ts")).alias("served_at"),
    )
    cached_in = passed.where(F.col("cache_enabled")).withColumn("status_code", F.col("response_status"))
    if seeds is not None:
        seeds = seeds.join(cached_in.select("instance", "gid").distinct(), ["instance", "gid"], "left_semi")
    decided = dedupe_fresh(cached_in, seeds=seeds, passthrough=rest_cols)
    cached = decided.select(
        *rest_cols,
        F.col("decision").alias("outcome"),
        F.when(F.col("decision") == "hit", F.col("anchor_rid"))
        .when(F.col("decision") == "fetched", F.col("rid"))
        .alias("served_by_rid"),
        F.lit(None).cast("int").alias("rule_priority"),
        F.col("served_status").alias("status_code"),
        "reason",
        F.when(F.col("decision") == "hit", F.col("anchor_ts"))
        .when(F.col("decision") == "fetched", F.col("ts"))
        .alias("served_at"),
    )
    return stubbed.unionByName(uncached).unionByName(cached)


def route_requests(
    requests: DataFrame,
    responses: DataFrame,
    settings: DataFrame,
    rules: list[Rule],
    use_proxy: bool,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """One routed row per distinct request: outcome, serving fetch, rule and served status."""
    prepared = prepare_requests(requests, settings, use_proxy, rules)
    return route_prepared(attach_status(prepared, responses), rules, seeds)
