"""Outcome counters per instance, and dashboard totals over uploaded snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.status import is_success
from crawlframe.sizing import broadcast_if_small

COUNTERS = (
    "requests",
    "successful_requests",
    "failed_requests",
    "intercepted_requests",
    "cache_hits",
    "cache_sets",
)


def counter_columns() -> list[Column]:
    """The six counters as aggregate expressions over routed rows.

    ``requests`` counts hits and fetches; intercepted and unanswered rows
    are outside it. ``cache_sets`` counts fetches of cache-enabled instances.
    """
    outcome = F.col("outcome")
    answered = outcome.isin("hit", "fetched")
    ok = answered & F.coalesce(is_success(F.col("status_code")), F.lit(False))
    return [
        F.count_if(answered).alias("requests"),
        F.count_if(ok).alias("successful_requests"),
        F.count_if(answered & ~ok).alias("failed_requests"),
        F.count_if(outcome == "intercepted").alias("intercepted_requests"),
        F.count_if(outcome == "hit").alias("cache_hits"),
        F.count_if((outcome == "fetched") & F.col("cache_enabled")).alias("cache_sets"),
    ]


def instance_counters(routed: DataFrame) -> DataFrame:
    """Six counters per instance (map-side partial aggregation, one small shuffle)."""
    return routed.groupBy("instance").agg(*counter_columns())


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Latest parsed snapshot per instance name: greatest ``updated_at``, then greater ``requests``."""
    valid = snapshots.where(F.col("updated_at").isNotNull())
    best = F.max_by(
        F.struct(*[F.col(c) for c in COUNTERS], F.col("updated_at").alias("snapshot_at")),
        F.struct("updated_at", "requests"),
    )
    return valid.groupBy(F.col("name").alias("instance")).agg(best.alias("s")).select("instance", "s.*")


def dashboard_totals(settings: DataFrame, snapshots: DataFrame, routed: DataFrame) -> DataFrame:
    """Latest snapshot plus counters of routed rows strictly after it, per configured instance."""
    latest = latest_snapshots(snapshots)
    # One row per instance: broadcast after a size check, so the routed rows are never shuffled by instance.
    after = routed.join(broadcast_if_small(latest.select("instance", "snapshot_at")), "instance", "left").where(
        F.col("snapshot_at").isNull() | (F.col("ts") > F.col("snapshot_at"))
    )
    deltas = instance_counters(after)
    base = settings.select("instance").distinct()
    joined = base.join(latest, "instance", "left").join(deltas.select(
        "instance", *[F.col(c).alias("d_" + c) for c in COUNTERS]), "instance", "left")
    totals = [
        (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col("d_" + c), F.lit(0))).cast("long").alias(c)
        for c in COUNTERS
    ]
    out = joined.select("instance", "snapshot_at", *totals)
    return out.withColumn("display_requests", F.format_number(F.col("requests"), 0))

