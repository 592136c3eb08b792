"""A Merkle manifest of a table: one root hash that proves every row.

Rows are leaves of one hash tree per group, and the groups' roots are leaves of
a last tree. All trees are worked through by time-forward processing. Nodes
carry labels that grow from the leaves to the root, and a priority queue ordered
by label hands each node its children's digests when its turn comes. Then the
labels are swept backwards, and every node hands its children the way from them
to the root, which is the proof of a leaf.

The queue is external: a task sweeps a stretch of neighbouring nodes, and what it
sends beyond that stretch are rows, which Spark sorts and takes to the task that
works on their labels. A group of any size is thus spread over many tasks.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.lineage import settle

# Consecutive nodes that become one, and levels that one task climbs at a time.
FANOUT = 16
LEVELS = 3

NODE = "tree string, place long, width long, digest string"
WAY = "tree string, place long, subroot string, way array<string>"
PROVEN = "tree string, id long, leaf string, current string, subroot string, proof string, folded_root string"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and the text; null is a dash."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Roots and proofs for ``leaves``, and whether what each row holds now still leads to the root.

    ``leaves`` has ``tree`` (string, the group), ``id`` (long), ``leaf`` (the
    recorded digest) and ``current`` (the digest of the row as it is now). In a
    tree, leaves ascend by id; every 16 neighbours become the digest of their
    digests, level by level, until one is left, the tree's ``subroot``. The
    subroots, in the byte order of their trees, become the ``root`` likewise.

    Returns one row per leaf: the given columns, ``subroot``, ``root``, ``proof``
    (the digest of all siblings on the way up), ``folded_root`` (where ``current``
    leads with these siblings) and ``verified`` (whether that is the root). A null
    tree is a group of its own and comes first, as does a null id. Rows that share
    an id are ordered by their digests. No leaves give no rows.
    """
    # Every name gets a mark in front, so that a null can be the empty name, which comes first.
    # The rows are hashed once and written, since finding the ranges would read them again.
    named = settle(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))))
    placed = _placed(named, ["id", "leaf", "current"], "id long, leaf string, current string")
    levels, subroots = _climb(placed.select("tree", "place", "width", F.col("leaf").alias("digest")))

    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("digest").alias("subroot"), "step")
    trees = _placed(trees, ["name"], "name string, subroot string, step int")
    last_levels, roots = _climb(trees.select("tree", "place", "width", F.col("subroot").alias("digest")))
    found = roots.first()
    root = F.lit(found.digest if found else None)

    # Backwards: from the root to the trees, and from there to the leaves.
    start = roots.select("tree", F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), _no_way(), "step")
    ways = _hand_on(last_levels[0], _descend(last_levels, start))
    ways = trees.join(ways.select("place", "way"), "place")
    ways = settle(ways.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "way", "step"))
    proven = _meet(placed, _descend(levels, ways), _prove, PROVEN)
    tree = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return proven.withColumns({"tree": tree, "root": root, "verified": F.col("folded_root") == root})


def _no_way() -> Column:
    return F.array().cast("array<string>").alias("way")


def _placed(rows: DataFrame, order: list[str], schema: str) -> DataFrame:
    """``rows`` with their ``place`` in the order of their tree, from 0, and the ``width`` of the tree.

    Rows are cut into ranges of equal size by tree and the first column of the
    order, whatever the size of a tree. Each range counts on its own; what came
    before in the same tree is then added.
    """
    names = ["tree", *order]
    ranges = settle(
        rows.select("tree", *[name.split()[0] for name in schema.split(", ")])
        .repartitionByRange(*names[:2])
        .sortWithinPartitions(*names)
        .mapInArrow(_count_on, f"tree string, {schema}, range_no int, nth long")
    )
    counts = ranges.groupBy("tree", "range_no").agg(F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range_no")) - F.col("rows")
    offsets = counts.select("tree", "range_no", before.alias("before"), F.sum("rows").over(tree).alias("width"))
    placed = ranges.join(offsets, ["tree", "range_no"]).withColumn("place", F.col("before") + F.col("nth"))
    return settle(placed.drop("range_no", "nth", "before"))


def _count_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each tree; they come sorted by tree."""
    range_no = TaskContext.get().partitionId()
    last, seen = None, 0
    for batch in batches:
        trees = batch.column("tree").dictionary_encode()
        names, codes = trees.dictionary.to_pylist(), trees.indices.to_numpy()
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        lengths = np.diff(starts, append=len(codes))
        nth = np.arange(len(codes)) - np.repeat(starts, lengths)
        if len(codes):
            if names[codes[0]] == last:
                nth[: lengths[0]] += seen
            last, seen = names[codes[-1]], int(nth[-1]) + 1
        columns = [*batch.columns, pa.array(np.full(len(codes), range_no), pa.int32()), pa.array(nth, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "range_no", "nth"])


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes that each sweep started from, and the root of each tree with the ``step`` that found it."""
    levels: list[DataFrame] = []
    roots = None
    while True:
        raised = settle(nodes.groupBy("tree", _stretch()).applyInArrow(_raise, NODE))
        found = raised.where("width = 1").select("tree", "digest", F.lit(len(levels)).alias("step"))
        roots = found if roots is None else roots.union(found)
        levels.append(nodes)
        nodes = raised.where("width > 1")
        if nodes.isEmpty():
            return levels, roots


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The way up from the top node of every stretch of the lowest level."""
    ways = None
    for step in reversed(range(len(levels))):
        found = roots.where(F.col("step") == step).drop("step")
        ways = found if ways is None else found.union(_hand_on(levels[step + 1], ways))
    return ways


def _hand_on(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    return settle(_meet(nodes, ways, _ways_of_nodes, WAY))


def _stretch() -> Column:
    return F.floor(F.col("place") / FANOUT**LEVELS).alias("stretch")


def _meet(nodes: DataFrame, ways: DataFrame, sweep: Callable, schema: str) -> DataFrame:
    """Sweep every stretch of ``nodes`` backwards, from the way of its top node."""
    stretches = nodes.groupBy("tree", _stretch())
    return stretches.cogroup(ways.groupBy("tree", F.col("place").alias("stretch"))).applyInArrow(sweep, schema)


class Stretch:
    """Up to ``FANOUT ** LEVELS`` neighbouring nodes of a tree and the nodes above them.

    A node's label is its height and its place; in this order it comes after all
    nodes below it.
    """

    def __init__(self, nodes: pa.Table, digest: str):
        nodes = nodes.sort_by("place")
        self.nodes = nodes
        self.place, self.width = (nodes.column(name)[0].as_py() for name in ("place", "width"))
        self.height = 0
        while self.height < LEVELS and self.width > 1:
            self.width, self.height = -(-self.width // FANOUT), self.height + 1
        self.children: dict[tuple[int, int], list[str]] = {}
        queue = [((1, place // FANOUT), place, text) for place, text in enumerate(nodes.column(digest).to_pylist(), self.place)]
        self.digest = queue[0][2]
        while queue and self.height:
            label = queue[0][0]
            children = []
            while queue and queue[0][0] == label:
                children.append(heapq.heappop(queue)[2])
            self.children[label] = children
            self.digest = sha256("".join(children))
            height, place = label
            if height < self.height:
                heapq.heappush(queue, ((height + 1, place // FANOUT), place, self.digest))

    def ways_down(self, way: list[str]) -> Iterator[list[str]]:
        """The way from each node of the stretch, in order, to the root: what stands before and after it, level by level."""
        if not self.height:
            yield way
            return
        queue = [(-self.height, -(self.place // FANOUT**self.height), way)]
        lowest = []
        while queue:
            height, place, way = heapq.heappop(queue)
            children = self.children[-height, -place]
            if height == -1:
                lowest.append((children, way))
                continue
            for nth in range(len(children)):
                siblings = ["".join(children[:nth]), "".join(children[nth + 1 :])]
                heapq.heappush(queue, (height + 1, place * FANOUT - nth, siblings + way))
        for children, way in reversed(lowest):
            for nth in range(len(children)):
                yield ["".join(children[:nth]), "".join(children[nth + 1 :]), *way]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _raise(nodes: pa.Table) -> pa.Table:
    stretch = Stretch(nodes, "digest")
    top = {
        "tree": nodes.column("tree")[0].as_py(),
        "place": stretch.place // FANOUT**stretch.height,
        "width": stretch.width,
        "digest": stretch.digest,
    }
    return pa.Table.from_pylist([top], _NODE)


def _ways_of_nodes(nodes: pa.Table, ways: pa.Table) -> pa.Table:
    top = ways.to_pylist()[0]
    found = Stretch(nodes, "digest").ways_down(top["way"])
    rows = [{**top, "place": place, "way": way} for place, way in enumerate(found, nodes.column("place").to_numpy().min())]
    return pa.Table.from_pylist(rows, _WAY)


def _prove(leaves: pa.Table, ways: pa.Table) -> pa.Table:
    """The proof of each leaf, and the root that its current digest leads to."""
    top = ways.to_pylist()[0]
    stretch = Stretch(leaves, "leaf")
    proofs, folded = [], []
    for digest, way in zip(stretch.nodes.column("current").to_pylist(), stretch.ways_down(top["way"]), strict=True):
        proofs.append(sha256("".join(way)))
        for before, after in zip(way[::2], way[1::2], strict=True):
            digest = sha256(before + digest + after)
        folded.append(digest)
    columns = [stretch.nodes.column(name) for name in ("tree", "id", "leaf", "current")]
    subroot = pa.array([top["subroot"]] * len(proofs), pa.string())
    names = ["tree", "id", "leaf", "current", "subroot", "proof", "folded_root"]
    return pa.table([*columns, subroot, pa.array(proofs, pa.string()), pa.array(folded, pa.string())], names=names)


_NODE = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("width", pa.int64()), ("digest", pa.string())])
_WAY = pa.schema(
    [("tree", pa.string()), ("place", pa.int64()), ("subroot", pa.string()), ("way", pa.list_(pa.string()))]
)
