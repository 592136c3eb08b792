"""URL expressions: rebuilding captured URLs, splitting them and rewriting queries.

URLs are split with one RFC 3986 style regular expression instead of
``parse_url``, which rejects hosts such as ``a_b.example`` and raises on
malformed input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme ':' '//' authority path ['?' query] ['#' fragment]
URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
# A percent sign not followed by two hex digits is a malformed escape.
QUERY = r"\?[^#]*"
BAD_ESCAPE = r"%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)"


def rebuilt_url(scheme: Column, host: Column, target: Column, via_connect: Column) -> Column:
    """Absolute URL of a captured request; tunnelled requests are ``https``."""
    return F.concat(F.when(via_connect, F.lit("https")).otherwise(scheme), F.lit("://"), host, target)


def strip_fragment(url: Column) -> Column:
    """The URL up to its first ``#``."""
    return F.substring_index(url, "#", 1)


def host_without_port(host: Column) -> Column:
    """Host text without a trailing port; bracketed IPv6 literals are kept whole."""
    return F.regexp_extract(host, r"^(\[[^\]]*\]|[^:]*)", 1)


def host_key(host: Column) -> Column:
    """Lower-case host without port, the grouping key of per-host reports."""
    return F.lower(host_without_port(host))


def parseable(url: Column) -> Column:
    """Whether the URL has the form of one and no malformed escape; a query may hold any ``%``."""
    return url.rlike(URL_PATTERN) & ~F.regexp_replace(url, QUERY, "").rlike(BAD_ESCAPE)


def authority(url: Column) -> Column:
    return F.regexp_extract(url, URL_PATTERN, 2)


def host_port(url: Column) -> Column:
    """Authority without user info: ``host`` or ``host:port``."""
    return F.regexp_extract(authority(url), r"^(?:.*@)?(.*)$", 1)


def url_host(url: Column) -> Column:
    """Host of an absolute URL without user info or port, as written; '' when unparseable."""
    return F.when(parseable(url), host_without_port(host_port(url))).otherwise(F.lit(""))


def url_host_lower(url: Column) -> Column:
    return F.lower(url_host(url))


def relative(url: Column) -> Column:
    """Path, query and fragment: the URL without scheme, user info and host."""
    rest = F.concat(
        F.regexp_extract(url, URL_PATTERN, 3),
        F.regexp_extract(url, URL_PATTERN, 4),
        F.regexp_extract(url, URL_PATTERN, 5),
    )
    return F.when(parseable(url), rest).otherwise(F.lit(""))


def decoded_path(url: Column) -> Column:
    """Percent-decoded path; ``+`` is kept as ``+``."""
    raw = F.regexp_extract(url, URL_PATTERN, 3)
    return F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def basepath(url: Column) -> Column:
    """Last decoded path element ignoring trailing slashes; '/' for the root, '.' for an empty path."""
    path = decoded_path(url)
    trimmed = F.regexp_replace(path, "/+$", "")
    base = (
        F.when(path == "", F.lit("."))
        .when(trimmed == "", F.lit("/"))
        .otherwise(F.substring_index(trimmed, "/", -1))
    )
    return F.when(parseable(url) & path.isNotNull(), base).otherwise(F.lit(""))


def last_segment(url: Column) -> Column:
    """Text after the last '/' of the relative URL, even inside the query; '/' if empty."""
    rel = relative(url)
    seg = F.substring_index(rel, "/", -1)
    return F.when(~parseable(url), F.lit("")).when(seg == "", F.lit("/")).otherwise(seg)


def url_proxy_host(url: Column) -> Column:
    """Host of a proxy URL without user, password or port; null when there is none."""
    host = url_host(F.trim(url))
    return F.when(url.isNull() | (host == ""), F.lit(None).cast("string")).otherwise(host)


def strip_query_params(url_nofrag: Column, drop_prefix: str = "utm_") -> Column:
    """Remove query keys starting with ``drop_prefix`` and sort the rest by decoded key.

    Pairs are split at '&'; a pair without '=' has an empty value; empty
    pairs are dropped. Sorting is stable within a key, and keys and values
    keep their original encoding. With no pair left the '?' goes too.
    """
    qpos = F.instr(url_nofrag, "?")
    base = F.when(qpos > 0, F.substring(url_nofrag, 1, qpos - 1)).otherwise(url_nofrag)
    query = F.when(qpos > 0, F.substring(url_nofrag, qpos + 1, 1 << 30)).otherwise(F.lit(""))
    pairs = F.filter(F.split(query, "&", -1), lambda p: p != "")

    def as_entry(p, i):
        eq = F.instr(p, "=")
        key = F.when(eq > 0, F.substring(p, 1, eq - 1)).otherwise(p)
        value = F.when(eq > 0, F.substring(p, eq + 1, 1 << 30)).otherwise(F.lit(""))
        return F.struct(
            F.coalesce(F.try_url_decode(key), key).alias("dk"), i.alias("pos"), key.alias("k"), value.alias("v")
        )

    kept = F.filter(F.transform(pairs, as_entry), lambda e: ~e["k"].startswith(drop_prefix))
    joined = F.array_join(F.transform(F.array_sort(kept), lambda e: F.concat(e["k"], F.lit("="), e["v"])), "&")
    return F.when(F.size(kept) > 0, F.concat(base, F.lit("?"), joined)).otherwise(base)


def rewrite_query(url: Column, set_params: dict[str, str] | None = None, delete: tuple[str, ...] = (),
                  delete_prefixes: tuple[str, ...] = ()) -> Column:
    """Set or delete query parameters of a URL column; keys come out sorted by decoded key.

    A key in ``set_params`` replaces every value of that key (an empty value
    deletes it); keys in ``delete`` or starting with one of
    ``delete_prefixes`` are removed. Scheme, host, path and fragment stay.
    New values are percent-encoded; kept pairs keep their encoding.
    """
    set_params = dict(set_params or {})
    hpos = F.instr(url, "#")
    fragment = F.when(hpos > 0, F.substring(url, hpos, 1 << 30)).otherwise(F.lit(""))
    head = F.when(hpos > 0, F.substring(url, 1, hpos - 1)).otherwise(url)
    qpos = F.instr(head, "?")
    base = F.when(qpos > 0, F.substring(head, 1, qpos - 1)).otherwise(head)
    query = F.when(qpos > 0, F.substring(head, qpos + 1, 1 << 30)).otherwise(F.lit(""))
    pairs = F.filter(F.split(query, "&", -1), lambda p: p != "")

    def as_entry(p, i):
        eq = F.instr(p, "=")
        key = F.when(eq > 0, F.substring(p, 1, eq - 1)).otherwise(p)
        value = F.when(eq > 0, F.substring(p, eq + 1, 1 << 30)).otherwise(F.lit(""))
        return F.struct(
            F.coalesce(F.try_url_decode(key), key).alias("dk"), i.alias("pos"), key.alias("k"), value.alias("v")
        )

    removed = list(delete) + list(set_params)

    def keep(e):
        cond = ~e["dk"].isin(*removed) if removed else F.lit(True)
        for prefix in delete_prefixes:
            cond = cond & ~e["dk"].startswith(prefix)
        return cond

    kept = F.filter(F.transform(pairs, as_entry), keep)
    added = [
        F.struct(F.lit(k).alias("dk"), F.lit(1 << 30).alias("pos"), F.url_encode(F.lit(k)).alias("k"),
                 F.url_encode(F.lit(v)).alias("v"))
        for k, v in sorted(set_params.items()) if v != ""
    ]
    entries = F.concat(kept, F.array(*added)) if added else kept
    joined = F.array_join(F.transform(F.array_sort(entries), lambda e: F.concat(e["k"], F.lit("="), e["v"])), "&")
    rebuilt = F.when(F.size(entries) > 0, F.concat(base, F.lit("?"), joined)).otherwise(base)
    return F.concat(rebuilt, fragment)
