"""Request-log queries: decoding, filters, keyset pages, item detail and listing lines.

The log is a time series keyed by ``rid``, which sorts in time order.
Filters stay simple column predicates on top-level columns so Spark pushes
them into the Parquet scan; pages are top-k queries (``ORDER BY ... LIMIT``)
that never sort the whole log.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.formatting import ns_to_ts, short_gid, size_text, time_text, utc_date
from crawlframe.functions.headers import empty_headers, empty_strings
from crawlframe.functions.status import status_class
from crawlframe.functions.urls import host_port, last_segment, url_proxy_host
from crawlframe.schemas import HEADERS_DDL
from crawlframe.shipping import ship_by_value

ship_by_value(__name__)

CONFIG_JSON = (
    "struct<ForceUA:boolean,UaType:string,UseProxy:boolean,SessionID:string,StickyCookies:boolean,"
    "StickyUA:boolean,CacheFreshness:string,CacheServeFailures:boolean>"
)
SESSION_JSON = "struct<ID:string,UserAgent:string,ProxyURL:string,CreatedAt:string>"
RFC3339_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
JSON_OPTIONS = {"mode": "PERMISSIVE"}

# Longest listing name shown, in characters.
NAME_WIDTH = 120


def _json(col: str, ddl: str) -> Column:
    return F.from_json(F.col(col), ddl, JSON_OPTIONS)


def decoded_columns() -> dict[str, Column]:
    """Typed columns from the log's JSON text; bad or null JSON gives empty values."""
    config = _json("config", CONFIG_JSON)
    session = _json("session", SESSION_JSON)
    created = session["CreatedAt"]
    created_ts = F.when(
        created.rlike(r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"),
        F.try_to_timestamp(F.upper(created), F.lit(RFC3339_PATTERN)),
    )
    ts = ns_to_ts(F.col("ts_ns"))
    return {
        "ts": ts,
        "date": utc_date(ts),
        "request_headers": F.coalesce(_json("request_headers", HEADERS_DDL), empty_headers()),
        "response_headers": F.coalesce(_json("response_headers", HEADERS_DDL), empty_headers()),
        "transfer_encoding": F.coalesce(_json("transfer_encoding", "array<string>"), empty_strings()),
        "ua_type": F.coalesce(config["UaType"], F.lit("")),
        "sticky_cookies": F.coalesce(config["StickyCookies"], F.lit(False)),
        "max_age_text": F.coalesce(config["CacheFreshness"], F.lit("")),
        "proxy_host": url_proxy_host(session["ProxyURL"]),
        "session_created_at": created_ts,
    }


def decode_log(raw_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add decoded columns (all, or the named ones) to the exported log."""
    decoded = decoded_columns()
    names = list(decoded) if columns is None else columns
    return raw_log.withColumns({n: decoded[n] for n in names})


def classify(log: DataFrame) -> DataFrame:
    return log.select("rid", "status_code", status_class(F.col("status_code")).alias("status_class"))


# --- filters ---------------------------------------------------------------

def _as_int(value, what: str) -> int:
    if isinstance(value, bool):
        raise ValueError(f"{what} must be an integer, got {value!r}")
    if isinstance(value, int):
        return value
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value.strip()):
        return int(value.strip())
    raise ValueError(f"{what} must be an integer, got {value!r}")


def rfc3339_to_ns(text: str) -> int:
    """RFC 3339 text with ``Z`` or an offset to epoch nanoseconds."""
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})", text
    ):
        raise ValueError(f"not an RFC 3339 time: {text!r}")
    m = re.fullmatch(r"(.{19})(?:\.(\d+))?(.*)", text)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    zone = "+00:00" if zone in ("Z", "z") else zone
    dt = datetime.fromisoformat(base.replace("t", "T") + zone)
    whole = int((dt - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds())
    return whole * 1_000_000_000 + int((frac + "000000000")[:9])


def parse_code(code: str) -> tuple[bool, int]:
    """``'404'`` -> (False, 404); ``'!404'`` -> (True, 404)."""
    if not isinstance(code, str):
        code = str(_as_int(code, "status code"))
    negate = code.startswith("!")
    return negate, _as_int(code[1:] if negate else code, "status code")


def log_predicate(
    size_from=None,
    size_to=None,
    time_from: str | None = None,
    time_to: str | None = None,
    url: str | None = None,
    code: str | None = None,
    gid: str | None = None,
    session_id: str | None = None,
    hit: bool | None = None,
    method: str | None = None,
    has_date: bool = False,
    time_ns: Column | None = None,
) -> Column | None:
    """One conjunction of the given filters; ``None`` when no filter is given.

    Bounds are inclusive and a null column fails every predicate. Bad
    arguments raise ``ValueError`` before any data is read.
    """
    preds: list[Column] = []
    time_ns = F.col("ts_ns") if time_ns is None else time_ns
    if size_from is not None:
        preds.append(F.col("content_length") >= _as_int(size_from, "size_from"))
    if size_to is not None:
        preds.append(F.col("content_length") <= _as_int(size_to, "size_to"))
    if time_from is not None:
        lo = rfc3339_to_ns(time_from)
        preds.append(time_ns >= F.lit(lo))
        if has_date:
            preds.append(F.col("date") >= F.lit(datetime.fromtimestamp(lo // 10**9, timezone.utc).date()))
    if time_to is not None:
        hi = rfc3339_to_ns(time_to)
        preds.append(time_ns <= F.lit(hi))
        if has_date:
            preds.append(F.col("date") <= F.lit(datetime.fromtimestamp(hi // 10**9, timezone.utc).date()))
    if url is not None:
        preds.append(F.col("url").contains(F.lit(url)))
    if code is not None:
        negate, value = parse_code(code)
        preds.append(F.col("status_code") != value if negate else F.col("status_code") == value)
    if gid is not None:
        preds.append(F.col("gid") == F.lit(gid))
    if session_id is not None:
        preds.append(F.col("session_id") == F.lit(session_id))
    if hit is not None:
        if not isinstance(hit, bool):
            raise ValueError(f"hit must be a boolean, got {hit!r}")
        preds.append(F.col("cache_hit") == F.lit(hit))
    if method is not None:
        preds.append(F.col("method") == F.lit(method))
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def filter_log(log: DataFrame, **filters) -> DataFrame:
    """Rows passing every given filter; with no filter, every row.

    Filters: ``size_from``, ``size_to``, ``time_from``, ``time_to`` (RFC
    3339), ``url`` (literal substring), ``code`` ('404' or '!404'), ``gid``,
    ``session_id``, ``hit`` and ``method``. A log with a ``date`` partition
    column also gets a date predicate, so whole partitions are skipped.
    """
    # The exported log counts nanoseconds; the log that a crawl writes has a timestamp.
    time_ns = None if "ts_ns" in log.columns else F.unix_micros("ts") * 1000
    pred = log_predicate(has_date="date" in log.columns, time_ns=time_ns, **filters)
    return log if pred is None else log.where(pred)


# --- pages -----------------------------------------------------------------

def page_log(log: DataFrame, n: int = 100, start_after: str | None = None, end_before: str | None = None) -> DataFrame:
    """One keyset page, newest first, with ``position`` and both cursors on every row.

    ``end_before`` pages to older rows, ``start_after`` to newer ones; none
    gives the newest page. ``older_cursor`` is the last row's rid when an
    older row exists, ``newer_cursor`` the first row's rid when a newer one
    does. The page is a top-k; only the log's smallest and largest rid are
    aggregated besides it.
    """
    if start_after is not None and end_before is not None:
        raise ValueError("give at most one of start_after and end_before")
    if n <= 0:
        raise ValueError("page size must be positive")
    if end_before is not None:
        page = log.where(F.col("rid") < F.lit(end_before)).orderBy(F.desc("rid")).limit(n)
    elif start_after is not None:
        page = log.where(F.col("rid") > F.lit(start_after)).orderBy(F.asc("rid")).limit(n)
    else:
        page = log.orderBy(F.desc("rid")).limit(n)
    bounds = log.agg(F.min("rid").alias("lo"), F.max("rid").alias("hi")).first()
    whole = Window.partitionBy(F.lit(0))
    page = page.withColumns({
        "position": F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("rid"))).cast("int"),
        "_page_lo": F.min("rid").over(whole),
        "_page_hi": F.max("rid").over(whole),
    })
    lo, hi = bounds["lo"], bounds["hi"]
    older = F.when(F.lit(lo).cast("string") < F.col("_page_lo"), F.col("_page_lo"))
    newer = F.when(F.lit(hi).cast("string") > F.col("_page_hi"), F.col("_page_hi"))
    return page.withColumns({"older_cursor": older, "newer_cursor": newer}).drop("_page_lo", "_page_hi")


def get_items(log: DataFrame, rids: DataFrame) -> DataFrame:
    """Full detail of the log rows whose rid is in ``rids`` (a one-column frame); repeats count once."""
    wanted = rids.select(F.col(rids.columns[0]).alias("rid")).distinct()
    found = log.join(wanted, "rid", "left_semi")
    return decode_log(found, ["ts", "request_headers", "response_headers", "ua_type", "proxy_host"])


# --- listing ---------------------------------------------------------------

def listing_columns(columns: Sequence[str] = ("ts_ns",)) -> list[Column]:
    """The listing line of a log row as display columns; ``columns`` are those that the log has."""
    ts = ns_to_ts(F.col("ts_ns")) if "ts_ns" in columns else F.col("ts")
    seg = last_segment(F.col("url"))
    name = F.when((seg == "/") | (seg == ""), host_port(F.col("url"))).otherwise(seg)
    return [
        F.col("rid"),
        F.col("status_code"),
        F.col("method"),
        F.substring(name, 1, NAME_WIDTH).alias("name"),
        short_gid(F.col("gid")).alias("short_gid"),
        F.col("session_id"),
        F.when(F.col("cache_hit"), F.lit("HIT")).otherwise(F.lit("MISS")).alias("cache_tag"),
        size_text(F.col("content_length")).alias("size_text"),
        time_text(ts).alias("time_text"),
    ]


def log_listing(log: DataFrame) -> DataFrame:
    return log.select(*listing_columns(log.columns))


# --- headers in long form, and merged logs -----------------------------------

def _header_lists(text: str | None) -> dict[str, list[str | None] | None]:
    """The JSON object of string lists in ``text``; empty when it is anything else."""
    try:
        found = json.loads(text) if text else None
    except (ValueError, RecursionError):
        return {}
    if not isinstance(found, dict):
        return {}
    for values in found.values():
        if values is not None and not (isinstance(values, list) and all(v is None or isinstance(v, str) for v in values)):
            return {}
    return found


def _header_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["rid", "side", "name", "position", "value"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.string()]
    for batch in batches:
        rows = [
            (row["rid"], side, _whole(name), position, _whole(value or ""))
            for row in batch.to_pylist()
            for side in ("request", "response")
            for name, values in _header_lists(row[f"{side}_headers"]).items()
            for position, value in enumerate(values or [], 1)
        ]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _whole(text: str) -> str:
    """Text without the unpaired surrogates that JSON escapes can write."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def header_values(log: DataFrame) -> DataFrame:
    """One row per header value of the exported log: ``rid``, ``side``, ``name``, ``position`` and ``value``.

    Null or malformed JSON, and JSON that is no object of string lists, gives
    no rows for that side. A null in a list counts as empty text.
    """
    texts = log.select("rid", "request_headers", "response_headers")
    return texts.mapInArrow(_header_rows, "rid string, side string, name string, position int, value string")


def merge_logs(exported: DataFrame, written: DataFrame) -> DataFrame:
    """The exported log in the columns of the log that a crawl writes, together with that log.

    Where both have a ``rid``, the written row counts, so merging again changes
    nothing. ``source`` tells the two apart.
    """
    session = F.try_parse_json("session")

    def text(field: str) -> Column:
        value = F.try_variant_get(session, f"$.{field}", "variant")
        is_text = F.schema_of_variant(value) == "STRING"
        return F.when(is_text, F.nullif(F.try_variant_get(session, f"$.{field}", "string"), F.lit("")))

    old = decode_log(exported, ["ts", "date"]).withColumns({"proxy_url": text("ProxyURL"), "user_agent": text("UserAgent")})
    old = old.join(written.select("rid"), "rid", "left_anti").withColumn("source", F.lit("legacy"))
    both = written.withColumn("source", F.lit("crawl"))
    columns = ["rid", "source", *(c for c in written.columns if c != "rid")]
    return both.select(*columns).unionByName(old.select(*columns))
