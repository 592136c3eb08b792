"""Exact top-k inner-product search over an impact-ordered index.

The integer components of a block of vectors are postings. They are kept in
segments by impact, that is by the size of the component, largest first. A
batch of queries takes up segment after segment. After each one, the norm of
what is still to come bounds every score from both sides. A query stops once
few vectors can still be among its best, and those are scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.lineage import settle

# Vectors in a block of the index, and queries that meet it at a time.
INDEX_ROWS = 16_384
QUERY_ROWS = 2_048
BATCH_ROWS = 128
# A query stops taking up segments when at most this share of a block can
# still be among its best.
RESCORE_SHARE = 0.05


def integer_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``floor(scale * x)`` for each component x.

    Rows without an id or vector, and vectors that are empty or hold a null or
    non-finite component, are left out. Rows that repeat an id count once, with
    the smallest vector.
    """
    sizes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .select(F.col("vec_id").cast("long"), sizes.alias("impacts"))
        .groupBy("vec_id")
        .agg(F.min("impacts").alias("impacts"))
    )


def top_k(vectors: DataFrame, queries: F.Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``queries`` is a condition on ``vec_id`` that marks the query rows. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores are
    ranked by the smaller id, and a query is no answer to itself. Missing
    components of a shorter vector count as zero.
    """
    impacts = settle(integer_vectors(vectors, scale))
    asked = impacts.where(queries)
    blocks = -(-impacts.count() // INDEX_ROWS)
    query_blocks = -(-asked.count() // QUERY_ROWS)
    index = _packed(impacts, max(1, blocks)).select(
        F.col("ids"), F.col("values"), F.explode(F.sequence(F.lit(0), F.lit(max(0, query_blocks - 1)))).alias("part")
    )
    requests = _packed(asked, max(1, query_blocks)).toDF("part", "query_ids", "query_values")
    found = (
        index.join(requests, "part")
        .repartition(max(1, blocks * query_blocks))
        .mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _packed(impacts: DataFrame, blocks: int) -> DataFrame:
    """Blocks of vectors as one row each: their ids and components as binary matrices."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return (
        impacts.withColumn("part", part)
        .groupBy("part")
        .applyInArrow(_pack, "part int, ids binary, values binary")
    )


def _pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    lists = rows.column("impacts").combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = np.zeros((len(rows), int(lengths.max())), dtype=np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return pa.table(
        {
            "part": pa.array([key[0].as_py()], pa.int32()),
            "ids": pa.array([rows.column("vec_id").to_numpy().tobytes()], pa.binary()),
            "values": pa.array([values.tobytes()], pa.binary()),
        }
    )


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, query_ids = (np.frombuffer(row[name], dtype=np.int64) for name in ("ids", "query_ids"))
            values = np.frombuffer(row["values"], dtype=np.int64).reshape(len(ids), -1)
            asked = np.frombuffer(row["query_values"], dtype=np.int64).reshape(len(query_ids), -1)
            width = max(values.shape[1], asked.shape[1])
            index = ImpactIndex(ids, np.pad(values, ((0, 0), (0, width - values.shape[1]))))
            asked = np.pad(asked, ((0, 0), (0, width - asked.shape[1])))
            for first in range(0, len(query_ids), BATCH_ROWS):
                part = slice(first, first + BATCH_ROWS)
                yield index.search(query_ids[part], asked[part], k)


class ImpactIndex:
    """A block of integer vectors, sorted by id, with its postings in segments of falling impact."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        # Products stay exact as floats while sums fit into 53 bits.
        largest = float(np.abs(values).max(initial=0))
        self.number = np.float64 if largest**2 * values.shape[1] < 2**52 else np.int64
        sizes = np.abs(values)
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        bound = 1 << int(largest).bit_length()
        while bound > 1 or not self.segments:
            floor = bound // 2 if bound > 4 else 0
            postings = np.where((sizes >= max(floor, 1)) & (sizes < bound), values, 0)
            rest = np.where(sizes < floor, values, 0).astype(np.float64)
            self.segments.append((postings.astype(self.number), np.sqrt((rest**2).sum(axis=1))))
            bound = floor

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        """Up to ``k`` best vectors for each query, in no particular order."""
        norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        number = self.number if np.abs(queries).max(initial=0) < 2**20 else np.int64
        scores = np.zeros((len(queries), len(self.ids)), dtype=number)
        own = self.ids[None, :] == query_ids[:, None]
        open_rows = np.arange(len(queries))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for postings, rest in self.segments:
            scores[open_rows] += queries[open_rows].astype(number) @ postings.T.astype(number)
            if not rest.any():
                break
            if len(self.ids) <= k + 1:
                continue
            # What is still to come can change a score by at most this much.
            slack = rest * norms[open_rows, None] * (1 + 1e-9)
            low = np.where(own[open_rows], -np.inf, scores[open_rows] - slack)
            proven = np.partition(low, len(self.ids) - k, axis=1)[:, len(self.ids) - k]
            possible = (scores[open_rows] + slack >= proven[:, None]) & ~own[open_rows]
            done = possible.sum(axis=1) <= max(k, RESCORE_SHARE * len(self.ids))
            for row, members in zip(open_rows[done], possible[done], strict=True):
                places = np.flatnonzero(members)
                found.append(self._best(query_ids[row], self.values[places] @ queries[row], places, k))
            open_rows = open_rows[~done]
        for row in open_rows:
            places = np.flatnonzero(~own[row])
            found.append(self._best(query_ids[row], scores[row, places].astype(np.int64), places, k))
        columns = [np.concatenate(side) for side in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    def _best(
        self, query_id: int, scores: np.ndarray, places: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(scores) > k:
            # All above the k-th score, then the smallest ids among its equals.
            limit = np.partition(scores, len(scores) - k)[len(scores) - k]
            above = np.flatnonzero(scores > limit)
            chosen = np.concatenate([above, np.flatnonzero(scores == limit)[: k - len(above)]])
            scores, places = scores[chosen], places[chosen]
        return np.full(len(places), query_id), self.ids[places], scores
