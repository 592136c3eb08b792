"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets are
joined first, by a fingerprint of the set. The others go down several
independent trees: at each node a document follows branches chosen by its
minwise shingles, so that similar documents take a common path. Small nodes
are compared exhaustively on sketches. In a crowded node most documents share
the same passages, which say nothing about who resembles whom; there a document
goes on by the shingles in which it departs from the rest of its node. Those
that hardly depart meet a few members of the node instead.

Documents that met and agree on their sketches are compared on their full
shingle sets: small families of them at once, and large families only where
they met. The work thus grows with the documents, not with the pairs.

With the default of eight root branches, two documents of similarity 0.85
miss each other at all roots with probability 0.15 ** 8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.components import connected_components
from crawlframe.llm.lineage import sent_if_few, settle, settle_ids
from crawlframe.llm.words import mix, shingle_sets

# Root branches over all trees, and minwise shingles in a sketch.
ROOTS = 8
SKETCH = 64
# Documents in a node that are compared with each other at once.
NODE_ROWS = 1024
# Full sets compared at once: documents, and shingles over all of them.
TILE_ROWS = 1024
TILE_SHINGLES = 2_000_000
# Documents of a family or of a crowded node that are compared with all others of it.
HUBS = 8
# Branches that a document follows out of a crowded node at the first level;
# each further level has half as many, and one at least. Documents that share
# much with a crowd are in such nodes at most of their roots, and try anew at each.
BRANCHES = 3
# Crowded nodes whose hubs, with some 700 bytes each, are sent to all tasks; more are joined by shuffle.
SENT_NODES = 20_000

# How far the share of equal sketch positions may stay below the similarity. An
# agreement of 64 positions strays by 0.05 from the similarity, so a pair at
# the threshold lies about four deviations above this.
SLACK = 0.2

_SEEDS = mix(np.arange(1, 2 * SKETCH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FLIPS, _FACTORS = _SEEDS[:SKETCH, None], _SEEDS[SKETCH:, None] | np.uint64(1)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have at least the given Jaccard similarity.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    the set), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether the document is that smallest one).

    Null, empty and blank texts have an empty set, are linked with nothing and
    kept. Rows that repeat an id count as one document with the links of all
    of them. A row without an id is linked with nothing: its component is null
    and it is kept. Other columns of ``docs`` play no part.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = settle(
        texts.mapInArrow(
            lambda batches: _sketch(batches, shingle_words),
            "doc_id long, n_shingles long, set_key binary, roots array<long>, sketch binary",
        )
    )
    distinct = settle(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("roots").alias("roots"),
            F.first("sketch").alias("sketch"),
        )
    )
    meetings = _meetings(distinct, similarity_percent / 100)
    repeated = settle(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.min("set_key").alias("low"), F.max("set_key").alias("high"))
        .where("rows > 1")
    )
    if not repeated.isEmpty():
        # Repeated rows would only fill the tasks that compare full texts.
        again = texts.join(repeated.select("doc_id"), "doc_id", "left_semi").distinct()
        texts = texts.join(repeated.select("doc_id"), "doc_id", "left_anti").union(again)
    links = _confirmed_links(texts, distinct, meetings, shingle_words, similarity_percent)
    several = repeated.where("low != high").select("doc_id")
    if not several.isEmpty():
        links = links.union(_links_of_several_texts(several, sketched, distinct))
    components = settle_ids(connected_components(links))

    first_copies = (
        distinct.select("set_key", F.col("doc_id").alias("id"))
        .join(components, "id", "left")
        .select("set_key", F.coalesce("component", "id").alias("component"))
    )
    labelled = sketched.select("doc_id", "n_shingles", "set_key").join(first_copies, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _links_of_several_texts(several: DataFrame, sketched: DataFrame, distinct: DataFrame) -> DataFrame:
    """Tie an id that stands for several different texts to the first document of each of them."""
    return (
        sketched.select("doc_id", "set_key")
        .join(several, "doc_id", "left_semi")
        .distinct()
        .join(distinct.select("set_key", F.col("doc_id").alias("first")), "set_key")
        .select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    )


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per text: size and fingerprint of its shingle set, root branches and sketch."""
    for batch in batches:
        sizes, keys, roots, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), width):
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None), roots.append(None), sketches.append(None)
                continue
            least = np.full(SKETCH, np.iinfo(np.uint64).max, dtype=np.uint64)
            for part in range(0, len(shingles), 4096):
                shuffled = (shingles[part : part + 4096] ^ _FLIPS) * _FACTORS
                np.minimum(least, shuffled.min(axis=1), out=least)
            least = mix(least)
            total = np.array([len(shingles), shingles.sum(), mix(shingles).sum()], dtype=np.uint64)
            keys.append(total.tobytes())
            roots.append(least[:ROOTS].view(np.int64))
            sketches.append(least.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(roots, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_key", "roots", "sketch"],
        )


def _meetings(distinct: DataFrame, similarity: float) -> DataFrame:
    """Documents that met on tree paths and agree on their sketches: ``meeting`` and ``doc_id``."""
    paths = distinct.select(F.posexplode("roots").alias("branch", "least"), "doc_id", "sketch").select(
        F.xxhash64("branch", "least").alias("node"), "doc_id", "sketch"
    )
    found = []
    branches = BRANCHES
    while True:
        paths = settle(paths)
        crowded = settle_ids(paths.groupBy("node").count().where(F.col("count") > NODE_ROWS))
        # Each level is written on its own, so that no plan grows with the depth of the trees.
        found.append(
            settle(
                paths.join(crowded, "node", "left_anti")
                .repartition("node")
                .sortWithinPartitions("node")
                .mapInArrow(lambda batches: _groups_in_nodes(batches, similarity - SLACK), "meeting long, doc_id long")
            )
        )
        if crowded.isEmpty():
            break
        crowd = paths.join(crowded.select("node"), "node", "left_semi")
        hubs = [F.min_by(F.struct("doc_id", "sketch"), F.xxhash64("doc_id", F.lit(turn))) for turn in range(HUBS)]
        chosen = crowd.groupBy("node").agg(F.array(*hubs).alias("hubs")).join(crowded, "node")
        tiles = F.ceil(F.col("count") / NODE_ROWS).cast("long")
        chosen = chosen.select(
            "node", tiles.alias("tiles"), F.col("hubs.doc_id").alias("hubs"), F.col("hubs.sketch").alias("hub_sketches")
        )
        followed = settle(
            crowd.join(sent_if_few(settle(chosen), SENT_NODES), "node").mapInArrow(
                lambda batches, most=branches: _leave_crowd(batches, similarity - SLACK, most),
                "node long, doc_id long, sketch binary, tiles long, hub long, nodes array<long>",
            )
        )
        # Each node cuts its documents anew, so that they meet different company.
        tile = F.xxhash64("node", "hub", F.pmod(F.xxhash64("doc_id", "node"), "tiles"))
        found.append(
            followed.where("hub is not null")
            .select(tile.alias("meeting"), F.explode(F.array("doc_id", "hub")).alias("doc_id"))
            .distinct()
        )
        paths = followed.select(F.explode("nodes").alias("node"), "doc_id", "sketch")
        branches = max(1, branches // 2)
    meetings = found[0]
    for more in found[1:]:
        meetings = meetings.union(more)
    return settle(meetings) if len(found) > 1 else meetings


def _leave_crowd(batches: Iterator[pa.RecordBatch], least: float, most: int) -> Iterator[pa.RecordBatch]:
    """The first hub of its crowded node that a document agrees with, and the nodes that it goes on to.

    A position in which most hubs agree tells the documents of the node not
    apart. Of the others, each node has an order of its own, and a document
    takes its first ones. Down a path the positions differ, so it has an end.
    """
    positions = np.arange(SKETCH, dtype=np.uint64) << np.uint64(8)
    for batch in batches:
        nodes, first, which = np.unique(batch.column("node").to_numpy(), return_index=True, return_inverse=True)
        ids = batch.column("doc_id").to_numpy()
        own = _matrix(batch.column("sketch"))
        firsts = pa.array(first)
        hub_ids = np.array(batch.column("hubs").take(firsts).to_pylist(), dtype=np.int64).reshape(-1, HUBS)
        sketches = batch.column("hub_sketches").take(firsts).to_pylist()
        hubs = np.frombuffer(b"".join(b"".join(row) for row in sketches), dtype=np.uint8).reshape(-1, HUBS, SKETCH)

        near = np.zeros(len(ids), dtype=np.int64)
        alone = np.ones(len(ids), dtype=bool)
        for turn in range(HUBS):
            agrees = alone & ((own == hubs[which, turn]).mean(axis=1) >= least)
            near[agrees] = hub_ids[which[agrees], turn]
            alone &= ~agrees
        alone |= near == ids

        votes = (hubs[:, :, None] == hubs[:, None]).sum(axis=2)
        usual = np.take_along_axis(hubs, votes.argmax(axis=1)[:, None], axis=1)[:, 0]
        marks = mix((positions + own) ^ mix(nodes.view(np.uint64))[which, None])
        marks[own == usual[which]] = np.iinfo(np.uint64).max
        marks = np.sort(marks, axis=1)[:, :most]
        taken = marks != np.iinfo(np.uint64).max
        ends = np.concatenate([[0], np.cumsum(taken.sum(axis=1))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(name) for name in ("node", "doc_id", "sketch", "tiles")),
                pa.array(near, pa.int64(), mask=alone),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(marks[taken].view(np.int64))),
            ],
            ["node", "doc_id", "sketch", "tiles", "hub", "nodes"],
        )


def _matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)


def _groups_in_nodes(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare all documents of each node on their sketches; rows come sorted by node."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        nodes = rows.column("node").to_numpy()
        # The last node may go on in the next batch.
        whole = int(np.searchsorted(nodes == nodes[-1], True)) if len(nodes) else 0
        held = rows.slice(whole)
        yield _node_groups(rows.slice(0, whole), least)
    if held is not None:
        yield _node_groups(held, least)


def _node_groups(rows: pa.Table, least: float) -> pa.RecordBatch:
    nodes = rows.column("node").to_numpy()
    ids = rows.column("doc_id").to_numpy()
    bounds = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]])) if len(nodes) else np.zeros(1, int)
    shared = np.repeat(np.diff(bounds), np.diff(bounds)) > 1
    sketches = np.zeros((len(nodes), SKETCH), dtype=np.uint8)
    if shared.any():
        sketches[shared] = _matrix(rows.column("sketch").combine_chunks().filter(pa.array(shared)))
    meetings, members = [], []
    enough = int(np.ceil(least * SKETCH))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first == 1:
            continue
        block = sketches[first:last]
        if last - first == 2:
            if np.count_nonzero(block[0] == block[1]) >= enough:
                meetings.append(nodes[[first, first]]), members.append(ids[first:last])
            continue
        equal = np.zeros((last - first, last - first), dtype=np.uint8)
        for column in block.T:
            equal += column[:, None] == column
        roots = group_roots(equal >= enough)
        tied = np.flatnonzero(np.bincount(roots, minlength=last - first)[roots] > 1)
        meetings.append(nodes[first] + roots[tied]), members.append(ids[first + tied])
    empty = [np.zeros(0, dtype=np.int64)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(side or empty), pa.int64()) for side in (meetings, members)], ["meeting", "doc_id"]
    )


def group_roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's group in a symmetric matrix of links."""
    roots = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, roots, len(linked)).min(axis=1)
        lower = lower[lower]
        if np.array_equal(lower, roots):
            return roots
        roots = lower


def _confirmed_links(
    texts: DataFrame, distinct: DataFrame, meetings: DataFrame, width: int, percent: int
) -> DataFrame:
    """Links between documents that met, decided on their full shingle sets.

    Documents that are tied together by meetings are a family. A small family
    is compared at once. A large one is cut into tiles, each compared within
    itself and with a few hubs of the family, which already ties most near
    copies together. Then the meetings of documents that are still apart decide.
    """
    firsts = meetings.groupBy("meeting").agg(F.min("doc_id").alias("a"))
    families = connected_components(meetings.join(firsts, "meeting").select("a", F.col("doc_id").alias("b")))
    members = settle(
        distinct.select("doc_id", "n_shingles").join(settle_ids(families.toDF("doc_id", "family")), "doc_id")
    )
    hubs = F.array(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(turn))) for turn in range(HUBS)])
    sizes = settle_ids(members.groupBy("family").agg(_tiles_needed().alias("tiles"), hubs.alias("hubs")))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    own = F.array(F.pmod(F.xxhash64("doc_id"), "tiles").cast("int"))
    placed = members.join(sizes, "family").select(
        "doc_id", "family", F.explode(F.when(F.array_contains("hubs", F.col("doc_id")), every).otherwise(own)).alias("tile")
    )

    def compared(places: DataFrame) -> DataFrame:
        groups = texts.join(settle_ids(places), "doc_id").groupBy(*[name for name in places.columns if name != "doc_id"])
        return groups.applyInArrow(lambda rows: _links_on_sets(rows, width, percent), "a long, b long")

    large = sizes.where("tiles > 1").select("family")
    if large.isEmpty():
        return compared(placed)
    links = settle(compared(placed))
    return links.union(compared(_meetings_apart(members.join(large, "family", "left_semi"), meetings, links)))


def _tiles_needed() -> F.Column:
    return F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("n_shingles") / TILE_SHINGLES)).cast("int")


def _meetings_apart(members: DataFrame, meetings: DataFrame, links: DataFrame) -> DataFrame:
    """Places of the documents in those meetings that ``links`` do not tie together yet.

    A meeting of long documents is cut into tiles, and each two of them meet.
    """
    parts = connected_components(links.join(members.select(F.col("doc_id").alias("a")), "a", "left_semi"))
    located = settle(
        meetings.join(settle_ids(members), "doc_id")
        .join(settle_ids(parts.toDF("doc_id", "part")), "doc_id", "left")
        .select("meeting", "doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("part"))
    )
    # Many documents meet in the same company at several nodes; once is enough.
    company = [F.count("*").alias("rows"), F.bit_xor(F.xxhash64("doc_id")).alias("who")]
    apart = (
        located.groupBy("meeting")
        .agg(F.min("part").alias("low"), F.max("part").alias("high"), _tiles_needed().alias("tiles"), *company)
        .where("low < high")
        .groupBy("rows", "who")
        .agg(F.min(F.struct("meeting", "tiles")).alias("one"))
        .select("one.*")
    )
    own = F.pmod(F.xxhash64("doc_id"), "tiles").cast("int")
    return (
        located.join(apart, "meeting")
        .select("meeting", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select("meeting", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def _links_on_sets(rows: pa.Table, width: int, percent: int) -> pa.Table:
    ids = rows.column("doc_id").to_numpy()
    sets = list(shingle_sets(rows.column("text").combine_chunks(), width))
    shared = intersection_sizes(sets)
    sizes = np.array([len(s) for s in sets])
    union = sizes[:, None] + sizes - shared
    roots = group_roots((100 * shared >= percent * union) & (shared > 0))
    tied = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.table({"a": pa.array(ids[roots[tied]], pa.int64()), "b": pa.array(ids[tied], pa.int64())})


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets share, as a product of 0/1 matrices."""
    sizes = np.zeros((len(sets), len(sets)))
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    numbers = np.cumsum(common) - 1
    keep = common[columns]
    owners, columns = owners[keep], numbers[columns[keep]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    width = max(64, 4_000_000 // len(sets))
    for start in range(0, int(common.sum()), width):
        first, last = np.searchsorted(columns, [start, start + width])
        block = np.zeros((len(sets), min(width, int(common.sum()) - start)), dtype=np.float32)
        block[owners[first:last], columns[first:last] - start] = 1
        sizes += block @ block.T
    np.fill_diagonal(sizes, [len(s) for s in sets])
    return sizes.astype(np.int64)
