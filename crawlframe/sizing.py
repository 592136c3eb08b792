"""Size checks that guard broadcasts, and spreading of inputs with few splits.

A side is only broadcast after its size has been measured against a bound;
larger sides are left to the planner's shuffle joins (and to adaptive
execution, which re-checks sizes at run time). The result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (settings, pools, sessions, rules) with more rows or bytes than
# this are joined by shuffle instead of broadcast.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast for ``df`` only when it is measured to hold few enough rows and bytes.

    No more than ``rows + 1`` rows are ever measured, so the check stays cheap
    for a large side too.
    """
    bytes_of_row = F.octet_length(F.to_json(F.struct("*")))
    found = df.limit(rows + 1).select(bytes_of_row.alias("size")).agg(F.count(F.lit(1)), F.sum("size")).first()
    return F.broadcast(df) if found[0] <= rows and (found[1] or 0) <= size else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer splits than there are cores.

    A table stored as a few large unsplittable files arrives as a few
    partitions, which would run all per-row work (regexes, digests, header
    maps) in a few tasks. Inputs that already arrive as many splits are left
    as they are, so large tables never pay for this shuffle. Streams are left
    to their source.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
