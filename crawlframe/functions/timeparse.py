"""Mixed-encoding timestamps of uploaded counter snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integers from this value on are milliseconds: as seconds they would pass the year 3000.
MILLIS_FROM = 32_535_216_000

# The last millisecond of the year 9999; greater numbers are no times.
LAST_MILLIS = 253_402_300_799_999

RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"


def mixed_timestamp(text: Column) -> Column:
    """Epoch seconds, epoch milliseconds or RFC 3339 text to a timestamp; null otherwise.

    Numbers beyond the year 9999 are null too.
    """
    digits = text.rlike(r"^[0-9]+$")
    number = text.try_cast("decimal(20,0)")
    as_int = F.when(number <= F.lit(LAST_MILLIS), number.cast("long"))
    rfc = F.try_to_timestamp(
        F.regexp_replace(F.regexp_replace(text, "[Tt ]", "T"), "[Zz]$", "+00:00"),
        F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"),
    )
    return (
        F.when(digits & (number >= F.lit(MILLIS_FROM)), F.timestamp_millis(as_int))
        .when(digits, F.timestamp_seconds(as_int))
        .when(text.rlike(RFC3339), rfc)
        .otherwise(F.lit(None).cast("timestamp"))
    )
