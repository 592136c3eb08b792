"""Display expressions for log listings and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of readable sizes, each 1000 times the previous one.
SIZE_UNITS = ("kB", "MB", "GB", "TB", "PB", "EB")


def size_text(n: Column) -> Column:
    """``999 B``, ``1.13 kB``, ``1000.00 kB``, ``1.00 MB``: base 1000, two decimals, half up.

    The unit is chosen before rounding and rounding is exact integer
    arithmetic, so ties round up consistently.
    """
    expr = F.when(n.isNull(), F.lit("")).when(n < 1000, F.concat(n.cast("string"), F.lit(" B")))
    for power in range(len(SIZE_UNITS), 0, -1):
        unit = 10 ** (3 * power)
        step = unit // 100  # one hundredth of the unit
        shifted = n + F.lit(step // 2) if step > 1 else n
        # Exact integer division: the numerator is a multiple of ``step``.
        hundredths = ((shifted - F.pmod(shifted, F.lit(step))) / F.lit(step)).cast("long")
        text = F.concat(
            F.floor(hundredths / 100).cast("string"),
            F.lit("."),
            F.lpad((hundredths % 100).cast("int").cast("string"), 2, "0"),
            F.lit(" " + SIZE_UNITS[power - 1]),
        )
        expr = expr.when(n >= F.lit(unit), text)
    return expr


def short_gid(gid: Column) -> Column:
    """First five characters of the alphanumeric text after the last '-'; '' if there is none."""
    return F.substring(F.regexp_extract(gid, r"-([A-Za-z0-9]+)$", 1), 1, 5)


def time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC for jobs), truncated to the second."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def ns_to_ts(ts_ns: Column) -> Column:
    """Epoch nanoseconds to a microsecond timestamp, dropping the sub-microsecond part.

    The division is done in exact decimal arithmetic; a double would lose
    precision at nanosecond magnitudes.
    """
    return F.timestamp_micros(F.floor(ts_ns.cast("decimal(20,0)") / F.lit(1000)).cast("long"))
