"""Hard negatives by exact integer matrix products in residue arithmetic.

Scores are inner products of integer vectors. Blocks of anchors meet blocks of
all vectors. For each pair of blocks the matrices are reduced modulo several
small primes and multiplied in single precision, which is exact for such small
numbers and the fastest product a processor has. The Chinese remainder theorem
gives the exact signed scores back.

A first pass finds the best vectors of each anchor's own label, its positives.
A second one takes, for each positive, the best vectors of other labels whose
score lies in a window around the positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.lineage import settle

# Components in a block of vectors, and in a block of anchors. Each block of
# anchors costs one copy of all vectors.
BLOCK_VALUES = 1 << 20
ANCHOR_VALUES = 1 << 21
# Scores held at a time.
TILE_SCORES = 1 << 22

# The largest primes below 512, as many as a product of 64-bit integers can need.
PRIMES = [n for n in range(511, 300, -2) if all(n % d for d in range(3, 23, 2))]
# So many products of two residues, each at most 255 in size, add up exactly in single precision.
EXACT_WIDTH = (1 << 24) // 255**2

SCORED = "anchor_id long, vec_id long, score long"
FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def hard_negatives(
    vectors: DataFrame,
    anchors: F.Column,
    positives: int = 5,
    negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives inside the window.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a
    condition on ``vec_id``. A component x counts as ``floor(scale * x)``. The
    positives of an anchor are the first ``positives`` other vectors of its
    label. Negatives have another label and a score from ``window_percent[0]``
    to ``window_percent[1]`` percent of the positive's score, both included; the
    first ``negatives`` are returned as ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Higher
    scores come first, equal ones by the smaller id.

    Rows without id, label or vector and vectors that hold a null or non-finite
    component take no part. Rows that repeat an id count once, with the smallest
    label and vector. Missing components of a shorter vector count as zero.
    Scores beyond 63 bits wrap around, as sums of Spark's ``long`` do. An anchor
    without positives, or a positive without negatives in its window, has no rows.
    """
    rows = settle(_integer_rows(vectors, scale))
    shape = rows.agg(F.count("*"), F.max(F.size("parts"))).first()
    width = max(1, shape[1] or 1)
    asked = rows.where(anchors)
    blocks = _blocks_of(shape[0], width, BLOCK_VALUES)
    anchor_blocks = _blocks_of(asked.count(), width, ANCHOR_VALUES)
    index = settle(_packed(rows, blocks, width))
    asked = settle(_packed(asked, anchor_blocks, width)).select(
        F.col("part").alias("to"), *[F.col(name).alias(f"anchor_{name}") for name in ("ids", "labels", "parts")]
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))

    def meet(anchor_rows: DataFrame, search: Callable, schema: str) -> DataFrame:
        pairs = index.withColumn("to", every).join(anchor_rows, "to").repartition(blocks * anchor_blocks)
        return pairs.mapInArrow(lambda batches: _search(batches, width, search), schema)

    nearest = meet(asked, lambda block: block.positives(positives), SCORED)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = settle(nearest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives))
    bounds = chosen.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks)).cast("int").alias("to")).agg(
        F.sort_array(F.collect_list(F.struct("anchor_id", "vec_id", "score"))).alias("chosen")
    )
    found = meet(asked.join(bounds, "to"), lambda block: block.negatives(negatives, window_percent), FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _integer_rows(vectors: DataFrame, scale: int) -> DataFrame:
    sizes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
        .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), sizes.alias("parts")).alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _blocks_of(rows: int, width: int, values: int) -> int:
    return max(1, -(-rows * width // values))


def _packed(rows: DataFrame, blocks: int, width: int) -> DataFrame:
    """Blocks of vectors as one row each, sorted by id: ids, labels and the matrix of components."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return rows.groupBy(part.alias("part")).applyInArrow(
        lambda key, block: _pack(key, block, width), "part int, ids binary, labels binary, parts binary"
    )


def _pack(key: tuple[pa.Scalar, ...], rows: pa.Table, width: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    lists = rows.column("parts").combine_chunks()
    values = np.zeros((len(rows), width), dtype=np.int64)
    values[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    columns = [rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), values]
    return pa.table(
        [pa.array([key[0].as_py()], pa.int32()), *[pa.array([column.tobytes()], pa.binary()) for column in columns]],
        names=["part", "ids", "labels", "parts"],
    )


def _search(batches: Iterator[pa.RecordBatch], width: int, search: Callable) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield from search(Meeting(row, width))


class Meeting:
    """A block of anchors and a block of vectors."""

    def __init__(self, row: dict, width: int):
        ids, labels, anchor_ids, anchor_labels, parts, anchor_parts = (
            np.frombuffer(row[name], dtype=np.int64)
            for name in ("ids", "labels", "anchor_ids", "anchor_labels", "parts", "anchor_parts")
        )
        self.ids, self.labels = ids, labels
        self.anchor_ids, self.anchor_labels = anchor_ids, anchor_labels
        self.parts, self.anchor_parts = parts.reshape(-1, width), anchor_parts.reshape(-1, width)
        self.chosen = row.get("chosen")

    def _scores(self) -> Iterator[tuple[int, np.ndarray]]:
        """The number of each anchor with its scores."""
        product = ResidueProduct(self.parts, self.anchor_parts)
        rows = max(1, TILE_SCORES // len(self.ids))
        for first in range(0, len(self.anchor_ids), rows):
            yield from enumerate(product.with_rows(slice(first, first + rows)), first)

    def positives(self, k: int) -> Iterator[pa.RecordBatch]:
        found = []
        for anchor, scores in self._scores():
            places = np.flatnonzero((self.labels == self.anchor_labels[anchor]) & (self.ids != self.anchor_ids[anchor]))
            places = places[first_places(scores[places], k)]
            found.append((np.full(len(places), self.anchor_ids[anchor]), self.ids[places], scores[places]))
        yield _batch(found, ["anchor_id", "vec_id", "score"])

    def negatives(self, k: int, window_percent: tuple[int, int]) -> Iterator[pa.RecordBatch]:
        found = []
        chosen: dict[int, list] = {}
        for positive in self.chosen:
            chosen.setdefault(positive["anchor_id"], []).append(positive)
        for anchor, scores in self._scores():
            positives = chosen.get(int(self.anchor_ids[anchor]))
            if not positives:
                continue
            other = np.flatnonzero(self.labels != self.anchor_labels[anchor])
            others = scores[other]
            for positive in positives:
                # Python's integers keep the window exact for scores of any size.
                low, high = -(-positive["score"] * window_percent[0] // 100), positive["score"] * window_percent[1] // 100
                inside = np.flatnonzero((others >= low) & (others <= high))
                inside = inside[first_places(others[inside], k)]
                given = [np.full(len(inside), value) for value in (self.anchor_ids[anchor], positive["vec_id"], positive["score"])]
                found.append((*given, self.ids[other[inside]], others[inside]))
        yield _batch(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _batch(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(side) for side in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def first_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal scores the first ones."""
    if len(scores) <= k:
        return np.arange(len(scores))
    limit = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > limit)
    return np.concatenate([above, np.flatnonzero(scores == limit)[: k - len(above)]])


class ResidueProduct:
    """Exact products of the rows of ``right`` with those of ``left``, both of 64-bit integers."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        largest = [max(abs(int(side.min(initial=0))), abs(int(side.max(initial=0)))) for side in (left, right)]
        bound = left.shape[1] * largest[0] * largest[1]
        self.primes, reach = [], 1
        for prime in PRIMES:
            # Signed digits reach up to half of the product of all primes, or a little less where one was rounded off.
            if reach // 4 >= bound and self.primes:
                break
            self.primes.append(prime)
            reach *= prime
        self.left = [_residues(left, prime) for prime in self.primes]
        self.right = [_residues(right, prime) for prime in self.primes]

    def with_rows(self, rows: slice) -> np.ndarray:
        """Scores of these rows of ``right`` with every row of ``left``.

        The score is put together in mixed radix: each prime adds a signed digit
        that makes the number right modulo this prime, too.
        """
        total, weight = None, 1
        for place, prime in enumerate(self.primes):
            left, right = self.left[place], self.right[place][rows]
            residue = np.zeros((len(right), len(left)), dtype=np.float32)
            for first in range(0, left.shape[1], EXACT_WIDTH):
                part = slice(first, first + EXACT_WIDTH)
                residue = _signed(residue + _signed(right[:, part] @ left[:, part].T, prime), prime)
            if total is None:
                total, so_far = residue.astype(np.int64), {other: residue for other in self.primes[1:]}
            else:
                digit = _signed((residue - _signed(so_far[prime], prime)) * pow(weight, -1, prime), prime)
                # Sums of longs wrap around where a score needs more than 63 bits.
                total += digit.astype(np.int64) * np.int64((weight + 2**63) % 2**64 - 2**63)
                for other in self.primes[place + 1 :]:
                    so_far[other] = _signed(so_far[other] + digit * (weight % other), other)
            weight *= prime
        return total


def _residues(values: np.ndarray, prime: int) -> np.ndarray:
    return _signed((values % prime).astype(np.float32), prime)


def _signed(values: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers below 2 ** 24 in size, modulo ``prime``, from -prime / 2 to prime / 2."""
    return values - np.rint(values / np.float32(prime)) * np.float32(prime)
