"""Declared schemas of the tables the jobs read. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

HEADERS = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
HEADERS_DDL = "map<string,array<string>>"

CRAWL_REQUESTS = T.StructType([
    T.StructField("rid", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("scheme", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("via_connect", T.BooleanType()),
    T.StructField("headers", HEADERS),
    T.StructField("body", T.BinaryType()),
])

CRAWL_RESPONSES = T.StructType([
    T.StructField("rid", T.StringType()),
    T.StructField("response_ts", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("proto", T.StringType()),
    T.StructField("response_headers", HEADERS),
    T.StructField("content_length", T.LongType()),
    T.StructField("transfer_encoding", T.ArrayType(T.StringType())),
    T.StructField("response_body", T.BinaryType()),
])

LEGACY_LOG = T.StructType([
    T.StructField("rid", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("gid", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("cache_hit", T.BooleanType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("request_headers", T.StringType()),
    T.StructField("config", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_headers", T.StringType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("transfer_encoding", T.StringType()),
])

SAVED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("html", T.StringType()),
])

INSTANCE_SNAPSHOTS = T.StructType([
    T.StructField("instance_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("requests", T.LongType()),
    T.StructField("intercepted_requests", T.LongType()),
    T.StructField("successful_requests", T.LongType()),
    T.StructField("failed_requests", T.LongType()),
    T.StructField("cache_hits", T.LongType()),
    T.StructField("cache_sets", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

KNOWN_SESSIONS = T.StructType([
    T.StructField("instance", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("proxy_url", T.StringType()),
])

INTERCEPT_RULES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("url_regex", T.StringType()),
    T.StructField("methods", T.ArrayType(T.StringType())),
    T.StructField("negate", T.BooleanType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_headers", HEADERS),
    T.StructField("response_body", T.BinaryType()),
])

INSTANCE_SETTINGS = T.StructType([
    T.StructField("instance", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("force_ua", T.BooleanType()),
    T.StructField("ua_type", T.StringType()),
    T.StructField("cache_freshness", T.StringType()),
    T.StructField("cache_serve_failures", T.BooleanType()),
    T.StructField("cache_enabled", T.BooleanType()),
    T.StructField("sessions_enabled", T.BooleanType()),
    T.StructField("interceptions_enabled", T.BooleanType()),
    T.StructField("log_enabled", T.BooleanType()),
])

PROXY_LINES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

AGENT_POOL = T.StructType([
    T.StructField("ua_type", T.StringType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("user_agent", T.StringType()),
])

TABLES = {
    "crawl_requests": CRAWL_REQUESTS,
    "crawl_responses": CRAWL_RESPONSES,
    "legacy_log": LEGACY_LOG,
    "saved_pages": SAVED_PAGES,
    "instance_snapshots": INSTANCE_SNAPSHOTS,
    "known_sessions": KNOWN_SESSIONS,
    "intercept_rules": INTERCEPT_RULES,
    "instance_settings": INSTANCE_SETTINGS,
    "proxy_lines": PROXY_LINES,
    "agent_pool": AGENT_POOL,
}
