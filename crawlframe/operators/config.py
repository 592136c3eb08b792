"""Per-request settings from control headers over per-instance defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.headers import (
    CONTROL_PREFIX,
    FALSE_VALUES,
    TRUE_VALUES,
    control_value,
    parse_bool,
)
from crawlframe.functions.urls import rebuilt_url, strip_fragment
from crawlframe.sizing import broadcast_if_small

# Freshness used when neither the request nor its instance gives a valid one: one week.
DEFAULT_MAX_AGE_S = 604_800
DEFAULT_UA_TYPE = "desktop"

CONFIG_COLUMNS = (
    "force_ua",
    "ua_type",
    "use_proxy",
    "session_id",
    "sticky_cookies",
    "sticky_ua",
    "max_age_s",
    "serve_failures",
)
FEATURE_COLUMNS = ("cache_enabled", "sessions_enabled", "interceptions_enabled", "log_enabled")


def freshness_known(value: Column) -> Column:
    """Whether a freshness text is usable: ``now``, ``any`` or whole seconds."""
    return value.isin("now", "any") | value.rlike(r"^[0-9]+$")


def freshness_seconds(value: Column) -> Column:
    """``now`` is 0 (always refetch), ``any`` is null (no age limit), digits are seconds."""
    return (
        F.when(value == "now", F.lit(0).cast("long"))
        .when(value == "any", F.lit(None).cast("long"))
        .otherwise(value.try_cast("long"))
    )


def with_urls(requests: DataFrame) -> DataFrame:
    url = rebuilt_url(F.col("scheme"), F.col("host"), F.col("target"), F.col("via_connect"))
    return requests.withColumn("url", url).withColumn("url_nofrag", strip_fragment(F.col("url")))


def resolve_config(
    requests: DataFrame, settings: DataFrame, use_proxy: bool, prefix: str = CONTROL_PREFIX
) -> DataFrame:
    """Add the resolved settings and instance feature flags to each request.

    Header values win over instance settings; an empty header value is
    ignored. Booleans are strict, so an unparseable value reads as false.
    ``use_proxy`` says whether the proxy pool has a usable line.
    """
    s = broadcast_if_small(
        settings.select(
            "instance",
            F.col("force_ua").alias("_s_force_ua"),
            F.col("ua_type").alias("_s_ua_type"),
            F.col("cache_freshness").alias("_s_freshness"),
            F.col("cache_serve_failures").alias("_s_serve_failures"),
            *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in FEATURE_COLUMNS],
        )
    )
    df = requests.join(s, "instance", "left")
    p = prefix.lower()
    # Look control headers up in the (small) map of control headers only.
    h = F.map_filter(F.col("headers"), lambda k, v: F.lower(k).startswith(p))
    ua_type = control_value(h, "UA-Type", prefix)
    session_id = control_value(h, "Session-ID", prefix)
    sticky_ua = control_value(h, "Sticky-UA", prefix)
    sticky_cookies = control_value(h, "Sticky-Cookies", prefix)
    freshness = control_value(h, "Cache-Freshness", prefix)
    serve_failures = control_value(h, "Cache-Serve-Failures", prefix)
    s_fresh = F.col("_s_freshness")
    max_age = (
        F.when(freshness_known(freshness), freshness_seconds(freshness))
        .when(freshness_known(s_fresh), freshness_seconds(s_fresh))
        .otherwise(F.lit(DEFAULT_MAX_AGE_S).cast("long"))
    )
    df = df.select(
        *[c for c in requests.columns],
        F.coalesce(F.col("_s_force_ua"), F.lit(False)).alias("force_ua"),
        F.coalesce(ua_type, F.col("_s_ua_type"), F.lit(DEFAULT_UA_TYPE)).alias("ua_type"),
        F.lit(bool(use_proxy)).alias("use_proxy"),
        session_id.alias("session_id"),
        F.when(sticky_cookies.isNull(), F.lit(True)).otherwise(parse_bool(sticky_cookies)).alias("sticky_cookies"),
        F.when(sticky_ua.isNull(), F.lit(True)).otherwise(parse_bool(sticky_ua)).alias("sticky_ua"),
        max_age.alias("max_age_s"),
        F.when(serve_failures.isNotNull(), parse_bool(serve_failures))
        .otherwise(F.coalesce(F.col("_s_serve_failures"), F.lit(False)))
        .alias("serve_failures"),
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in FEATURE_COLUMNS],
    )
    return df


def control_header_audit(requests: DataFrame, prefix: str = CONTROL_PREFIX) -> DataFrame:
    """Control-header values that are unknown or unparseable and silently fall back.

    One row per (instance, lower-case suffix, value) with the number of
    requests that carried it and the smallest such request ID.
    """
    p = prefix.lower()
    entries = requests.select(
        "rid", "instance", F.explode(F.map_entries(F.coalesce(F.col("headers"), F.create_map()))).alias("e")
    ).where(F.lower(F.col("e.key")).startswith(p))
    suffix = F.substring(F.lower(F.col("e.key")), len(p) + 1, 1 << 30)
    value = F.try_element_at(F.col("e.value"), F.lit(1))
    flags = TRUE_VALUES + FALSE_VALUES
    ok = (
        F.when(suffix.isin("sticky-ua", "sticky-cookies", "cache-serve-failures"), value.isin(*flags))
        .when(suffix == "cache-freshness", freshness_known(value))
        .when(suffix == "ua-type", value.isin("desktop", "mobile"))
        .when(suffix == "session-id", F.lit(True))
        .otherwise(F.lit(False))
    )
    bad = (
        entries.select("rid", "instance", suffix.alias("header"), value.alias("value"), ok.alias("ok"))
        .where(F.col("value").isNotNull() & (F.col("value") != "") & ~F.col("ok"))
        .dropDuplicates(["rid", "header", "value"])
    )
    return bad.groupBy("instance", "header", "value").agg(
        F.count(F.lit(1)).alias("bad_rows"), F.min("rid").alias("first_rid")
    )
