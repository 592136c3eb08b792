"""Cheap estimates for very large request tables: distinct URLs, latency quantiles, heavy hitters."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.shipping import ship_by_value
from crawlframe.sizing import broadcast_if_small

ship_by_value(__name__)

# Relative standard deviation of the distinct-count sketch (HyperLogLog++, 2^16 registers).
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact row count and sketched distinct ``value`` count per ``key``.

    Drop repeated rows first: the sketch is then the only per-key state,
    and partial sketches are merged after the map side.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct(value, DISTINCT_RSD).alias("approx_urls"),
    )


def latency_quantiles(df: DataFrame, key: str, value: str, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    q = F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY)
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("fetches"), q.alias("q"))
    names = [f"p{int(round(x * 100))}_ms" for x in quantiles]
    return per.select(key, "fetches", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def _summaries(column: str, capacity: int):
    """Per-partition frequent-item summary (mergeable Misra-Gries over Arrow batches).

    Any item holding more than 1/(capacity+1) of a partition's rows survives.
    """

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            vc = pc.value_counts(batch.column(column))
            for item, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[item] += n
            if len(counts) > capacity:
                cut = sorted(counts.values(), reverse=True)[capacity]
                counts = Counter({k: v - cut for k, v in counts.items() if v > cut})
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string())], names=[column])

    return run


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values holding at least ``share`` of the rows, with their exact counts.

    A value with that share overall has at least that share in some
    partition, so per-partition summaries yield every such value as a
    candidate; only candidates are then counted exactly. Nothing but the
    small candidate set crosses the network besides the final counts.
    """
    n = df.count()
    capacity = int(2 / share) + 1
    candidates = df.select(column).mapInArrow(_summaries(column, capacity), f"{column} string").distinct()
    exact = df.join(broadcast_if_small(candidates), column, "left_semi").groupBy(column).agg(
        F.count(F.lit(1)).alias("approx_requests")
    )
    return exact.where(F.col("approx_requests") >= F.lit(share * n))
