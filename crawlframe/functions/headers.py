"""Header-map expressions over ``map<string,array<string>>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.schemas import HEADERS_DDL

# Control headers are named <prefix><suffix>; the prefix matches in any case.
CONTROL_PREFIX = "X-Ctl-"

# Control-header suffixes that configure a request and are consumed by it.
KNOWN_SUFFIXES = (
    "UA-Type",
    "Session-ID",
    "Sticky-UA",
    "Sticky-Cookies",
    "Cache-Freshness",
    "Cache-Serve-Failures",
)

# Values read as true by the boolean control headers; anything else is false.
TRUE_VALUES = ("1", "t", "T", "true", "TRUE", "True")
# Values read as false; used only to report values that are neither.
FALSE_VALUES = ("0", "f", "F", "false", "FALSE", "False")


def empty_headers() -> Column:
    return F.create_map().cast(HEADERS_DDL)


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def first_value(headers: Column, name: str) -> Column:
    """First value of the first header named ``name`` (any case), in byte order of names.

    An empty first value counts as absent and gives null.
    """
    lname = name.lower()
    matching = F.map_filter(headers, lambda k, v: F.lower(k) == F.lit(lname))
    first_entry = F.try_element_at(F.array_sort(F.map_entries(matching)), F.lit(1))
    value = F.try_element_at(first_entry["value"], F.lit(1))
    return F.nullif(value, F.lit(""))


def control_value(headers: Column, suffix: str, prefix: str = CONTROL_PREFIX) -> Column:
    return first_value(headers, prefix + suffix)


def parse_bool(value: Column) -> Column:
    """Strict boolean: true only for the listed spellings, false for anything else."""
    return value.isin(*TRUE_VALUES)


def canonical_name(name: Column) -> Column:
    """``content-TYPE`` -> ``Content-Type``: upper-case the first letter of each dash-separated part."""
    parts = F.split(name, "-", -1)
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "-",
    )


def merge_names(headers: Column, name_fn) -> Column:
    """Rename every header with ``name_fn`` and merge names that become equal.

    Values of merged names are concatenated in byte order of the original
    name, then by position. A null map becomes empty.
    """
    entries = F.transform(
        F.array_sort(F.map_entries(F.coalesce(headers, empty_headers()))),
        lambda e: F.struct(name_fn(e["key"]).alias("k"), F.coalesce(e["value"], empty_strings()).alias("v")),
    )
    names = F.array_distinct(F.transform(entries, lambda e: e["k"]))
    values = F.transform(
        names, lambda n: F.flatten(F.transform(F.filter(entries, lambda e: e["k"] == n), lambda e: e["v"]))
    )
    return F.map_from_arrays(names, values)


def normalise_headers(headers: Column) -> Column:
    """Canonical header names, merged values; a null map becomes empty."""
    return merge_names(headers, canonical_name)


def header_lines(headers: Column) -> Column:
    """Sorted ``name:v1,v2`` lines, one per lower-cased name, merging names equal in lower case."""
    merged = merge_names(headers, F.lower)
    lines = F.transform(
        F.map_entries(merged), lambda e: F.concat(e["key"], F.lit(":"), F.array_join(e["value"], ","))
    )
    return F.array_sort(lines)


def set_header(headers: Column, canonical: str, values: Column) -> Column:
    """Replace header ``canonical`` (any case) with ``values``; a null ``values`` removes it."""
    kept = F.map_filter(headers, lambda k, v: F.lower(k) != F.lit(canonical.lower()))
    return F.when(values.isNull(), kept).otherwise(
        F.map_concat(kept, F.create_map(F.lit(canonical), values))
    )
