"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.lineage import settle

# Edges that one task of a round works on.
TASK_ROWS = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has the columns ``a`` and ``b`` (long). The result has ``id`` and
    ``component``. Loops, repeated edges and either direction are fine; edges
    with a null end are ignored, and a node with only a loop gets no row.

    Each round ties the neighbours of every node to the smallest of them,
    first the larger neighbours and then the smaller ones. Rows stay of the
    order of the edges, and the rounds grow with the logarithm of the nodes.
    """
    links = settle(_ordered(edges.select(F.col("a").cast("long"), F.col("b").cast("long"))))
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        # A small graph would otherwise leave thousands of tiny files at every shuffle
        # of a round. One that fits a single task is not shuffled at all.
        tasks = 1 + now[0] // TASK_ROWS
        links = settle(_small_star(_large_star(links, tasks), tasks).coalesce(tasks))
    roots = links.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return roots.union(roots.select("component", "component").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Edges from the smaller node ``a`` to the larger ``b``, each once."""
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _large_star(links: DataFrame, tasks: int) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    tied = both.where("b > a").join(least, "a").select(F.least("a", "least").alias("a"), "b")
    return _ordered(tied.coalesce(tasks))


def _small_star(links: DataFrame, tasks: int) -> DataFrame:
    links = links.coalesce(tasks)
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    tied = links.join(least, "b")
    # Both ends of a link are tied to the least neighbour, in one pass over the join.
    ends = tied.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return _ordered(ends.coalesce(tasks))


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
