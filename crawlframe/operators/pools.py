"""Proxy and user-agent pools."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.urls import url_proxy_host
from crawlframe.session import ensure_checkpoint_dir
from crawlframe.sizing import broadcast_if_small


class EmptyPoolError(ValueError):
    """Raised when a proxy list has no usable line."""


def trim_line(line):
    """Trim white space, including carriage returns, at both ends."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def usable_lines(proxy_lines: DataFrame) -> DataFrame:
    """Trimmed proxy lines that are not blank."""
    return proxy_lines.select("line_no", trim_line(F.col("line")).alias("proxy_url")).where(F.col("proxy_url") != "")


def proxy_pool(proxy_lines: DataFrame, require_non_empty: bool = True) -> DataFrame:
    """Numbered proxy pool: trimmed non-blank lines in ``line_no`` order, repeats kept, slots from 0.

    Lines are sorted and counted where they are; only the number of lines in
    each partition comes to the driver. An empty pool fails when
    ``require_non_empty``.
    """
    spark = proxy_lines.sparkSession
    ensure_checkpoint_dir(spark)
    # The id holds the partition in its upper bits and the line's place in it in the lower 33.
    placed = usable_lines(proxy_lines).orderBy("line_no").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    if not sizes and require_non_empty:
        raise EmptyPoolError("the proxy list has no usable line")
    starts = accumulate((r["count"] for r in sizes), initial=0)
    first = spark.createDataFrame([(r["part"], start) for r, start in zip(sizes, starts)], "part long, start long")
    numbered = placed.join(F.broadcast(first), part == F.col("part")).select(
        (F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).cast("int").alias("slot"), "proxy_url"
    )
    return numbered.withColumn("proxy_host", url_proxy_host(F.col("proxy_url")))


def agent_pool(agents: DataFrame) -> DataFrame:
    """User-agent pool with its size per type."""
    pool = agents.dropDuplicates(["ua_type", "slot"])
    return broadcast_if_small(pool.join(pool.groupBy("ua_type").agg(F.count(F.lit(1)).alias("pool_size")), "ua_type"))
