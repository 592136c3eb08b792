"""Request identity: the canonical request and its fingerprint (GID).

The GID is ``<lower-case host>-<sha256>`` over five newline-joined lines:
method as sent, URL without fragment, UA type, the SHA-256 of the sorted
canonical header lines, and the SHA-256 of the body (null equals empty).
Header order, header-name case, a forced User-Agent, Proxy-Connection and
consumed control headers therefore never change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.headers import CONTROL_PREFIX, KNOWN_SUFFIXES, header_lines
from crawlframe.functions.urls import host_key

EMPTY_BODY = bytearray(b"")


def identity_headers(headers: Column, force_ua: Column, prefix: str = CONTROL_PREFIX) -> Column:
    """Headers that enter the fingerprint.

    Drops Proxy-Connection, User-Agent when forced, and every known control
    header whose first value is non-empty (those were consumed as settings).
    """
    consumed = [(prefix + s).lower() for s in KNOWN_SUFFIXES]
    forced = F.coalesce(force_ua, F.lit(False))

    def dropped(k, v):
        lk = F.lower(k)
        first = F.coalesce(F.try_element_at(v, F.lit(1)), F.lit(""))
        return (
            (lk == "proxy-connection")
            | (forced & (lk == "user-agent"))
            | (lk.isin(*consumed) & (first != ""))
        )

    return F.map_filter(F.coalesce(headers, F.create_map().cast("map<string,array<string>>")), lambda k, v: ~dropped(k, v))


def canonical_lines(df: DataFrame, prefix: str = CONTROL_PREFIX) -> Column:
    return header_lines(identity_headers(F.col("headers"), F.col("force_ua"), prefix))


def gid_of(host: Column, method: Column, url_nofrag: Column, ua_type: Column, lines: Column, body: Column) -> Column:
    lines_hash = F.sha2(F.array_join(lines, "\n"), 256)
    body_hash = F.sha2(F.coalesce(body, F.lit(EMPTY_BODY)), 256)
    text = F.concat_ws(
        "\n",
        F.coalesce(method, F.lit("")),
        F.coalesce(url_nofrag, F.lit("")),
        F.coalesce(ua_type, F.lit("")),
        lines_hash,
        body_hash,
    )
    return F.concat(host_key(host), F.lit("-"), F.sha2(text, 256))


def with_fingerprint(df: DataFrame, url_column: str = "url_nofrag", prefix: str = CONTROL_PREFIX) -> DataFrame:
    """Add ``gid``; needs the resolved config (``force_ua``, ``ua_type``) and ``url_nofrag``."""
    lines = canonical_lines(df, prefix)
    return df.withColumn(
        "gid", gid_of(F.col("host"), F.col("method"), F.col(url_column), F.col("ua_type"), lines, F.col("body"))
    )


def canonical_request(df: DataFrame, prefix: str = CONTROL_PREFIX) -> DataFrame:
    return df.select("rid", "method", "url_nofrag", "ua_type", canonical_lines(df, prefix).alias("header_lines"))
