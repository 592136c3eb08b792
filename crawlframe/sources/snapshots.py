"""Counter snapshots uploaded by the account service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.headers import empty_strings
from crawlframe.functions.timeparse import mixed_timestamp
from crawlframe.operators.counters import COUNTERS


def ingest_snapshots(raw: DataFrame) -> DataFrame:
    """Parse the three time encodings and default missing counters and features.

    Times are read as text (never inferred): digits are epoch seconds, or
    milliseconds from 32535216000 on; other text must be RFC 3339.
    Unparseable times become null; see ``bad_snapshot_times``.
    """
    return raw.select(
        "instance_id",
        "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS],
        F.coalesce(F.col("features"), empty_strings()).alias("features"),
        mixed_timestamp(F.col("created_at")).alias("created_at"),
        mixed_timestamp(F.col("updated_at")).alias("updated_at"),
    )


def bad_snapshot_times(raw: DataFrame) -> DataFrame:
    """Snapshot rows with a time that does not parse, for the ingest report."""
    bad_created = mixed_timestamp(F.col("created_at")).isNull()
    bad_updated = mixed_timestamp(F.col("updated_at")).isNull()
    return raw.where(bad_created | bad_updated).select(
        "instance_id", "name", "created_at", "updated_at",
        bad_created.alias("bad_created_at"), bad_updated.alias("bad_updated_at"),
    )
