"""Pack documents into training sequences of several permitted lengths.

Bins are filled one at a time. The longest waiting piece opens a bin; for
every permitted length that holds it, the gap is filled with the pieces that
fit best, and the length with the least cost per token wins. In the end each
bin shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2_048, 4_096, 8_192, 16_384, 32_768)

# Pieces packed together; large enough that the few loose bins at the end of
# a shard do not matter.
SHARD_PIECES = 50_000


def sequence_cost(capacity: int, longest: int) -> float:
    """Cost of training on a sequence: linear layers, and attention that grows with its square."""
    return capacity * (1 + 0.25 * capacity / longest)


def pack_sequences(
    docs: DataFrame, length: F.Column | None = None, capacities: Sequence[int] = CAPACITIES, id_col: str = "doc_id"
) -> DataFrame:
    """Place every document in a bin.

    ``length`` is the size of a document, by default the UTF-8 bytes of
    ``text`` (its tokens under a byte-level model). A document longer than the
    largest capacity is cut into full pieces and a rest. Returns one row per
    piece: ``doc_id``, ``part`` (from 0), ``start`` in the document, ``length``,
    ``bin_id``, ``position`` in the bin and the bin's ``capacity``.

    Documents of length zero or null take no room: they get one row with a null
    bin. Repeated rows are packed each; rows without an id are packed too.
    """
    capacities = sorted(set(capacities))
    longest = capacities[-1]
    size = F.octet_length("text") if length is None else length
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    last = F.greatest(F.lit(0), F.ceil(F.col("size") / longest).cast("int") - 1)
    pieces = sized.select("doc_id", "size", F.explode(F.sequence(F.lit(0), last)).alias("part")).select(
        "doc_id",
        "part",
        (F.col("part").cast("long") * longest).alias("start"),
        F.least(F.lit(longest), F.col("size") - F.col("part").cast("long") * longest).cast("int").alias("length"),
    )
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64("doc_id", "part", "length"), F.lit(shards)).cast("int")
    schema = (
        "doc_id long, part int, start long, length int, bin_id long, position int, capacity int"
    )
    return (
        pieces.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(lambda key, rows: _pack_shard(key, rows, capacities), schema)
    )


def _pack_shard(key: tuple[pa.Scalar, ...], rows: pa.Table, capacities: Sequence[int]) -> pa.Table:
    rows = rows.drop_columns(["shard"]).sort_by([("length", "descending"), ("doc_id", "ascending"), ("part", "ascending")])
    lengths = rows.column("length").to_numpy()
    bins, positions, sizes = fill_bins(lengths, capacities)
    placed = lengths > 0
    ids = np.int64(key[0].as_py()) * (1 << 32) + bins
    for name, values, kind in (("bin_id", ids, pa.int64()), ("position", positions, pa.int32()), ("capacity", sizes, pa.int32())):
        rows = rows.append_column(name, pa.array(values, kind, mask=~placed))
    return rows


def fill_bins(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number, position and capacity for pieces given in falling order of length.

    Pieces of equal length are alike, so only their counts matter while a bin
    is planned. ``waiting`` has a bit for every length that is still there;
    its highest bit up to the gap is the piece that fits best.
    """
    counts = np.bincount(lengths, minlength=capacities[-1] + 1).tolist()
    ends = np.searchsorted(-lengths, -np.arange(len(counts)), side="right").tolist()
    waiting = sum(1 << size for size, count in enumerate(counts) if count and size)
    bins, positions, sizes = (np.zeros(len(lengths), dtype=np.int64) for _ in range(3))
    number = 0
    while waiting:
        first = waiting.bit_length() - 1
        plans = [_best_fit(first, capacity, counts, waiting) for capacity in capacities if capacity >= first]
        contents = min(plans, key=lambda plan: plan[0])[1]
        filled = sum(contents)
        capacity = next(size for size in capacities if size >= filled)
        position = 0
        for size in contents:
            piece = ends[size] - counts[size]
            bins[piece], positions[piece], sizes[piece] = number, position, capacity
            position += size
            counts[size] -= 1
            if not counts[size]:
                waiting ^= 1 << size
        number += 1
    return bins, positions, sizes


def _best_fit(first: int, capacity: int, counts: list[int], waiting: int) -> tuple[float, list[int]]:
    """Cost per token and contents of a bin of this capacity that starts with ``first``."""
    contents, gap = [first], capacity - first
    used = {first: 1}
    while gap > 0:
        fitting = waiting & ((1 << (gap + 1)) - 1)
        size = fitting.bit_length() - 1
        while size > 0 and used.get(size, 0) >= counts[size]:
            fitting ^= 1 << size
            size = fitting.bit_length() - 1
        if size <= 0:
            break
        contents.append(size)
        used[size] = used.get(size, 0) + 1
        gap -= size
    return sequence_cost(capacity, len(counts) - 1) / (capacity - gap), contents
