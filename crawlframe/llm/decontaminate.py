"""Find benchmark passages in documents by greedy string tiling.

Runs of words that a document shares with a benchmark item are seeds. Seeds
next to each other form matches; the longest match that touches no marked word
is marked on both sides, again and again, as in Karp-Rabin string tiling. An
item counts as leaked when the tiles cover enough of it, in whatever order its
passages stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.words import NOT_ALPHANUMERIC, find_words, text_chunks, word_windows

# Words in the shortest tile, and the share of an item that tiles must cover.
TILE_WORDS = 5
COVERAGE = 0.5

# Benchmark items that tasks hold at a time. A larger benchmark is taken up
# in several passes over the documents.
PASS_ITEMS = 20_000

# Bits of the largest filter, and its places for each hash that it marks.
_FILTER_BITS = 22
_FILTER_PLACES = 64


@dataclass
class SeedIndex:
    """All runs of ``width`` words in a set of items, sorted by hash."""

    item_ids: list[int | None]
    item_words: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    width: int

    def filter(self) -> np.ndarray:
        """Marks the low bits of every hash, to pass over most words of a document quickly."""
        bits = min(_FILTER_BITS, (_FILTER_PLACES * len(self.hashes)).bit_length())
        marks = np.zeros(1 << bits, dtype=bool)
        marks[self.hashes & np.uint64(len(marks) - 1)] = True
        return marks


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS, coverage: float = COVERAGE
) -> DataFrame:
    """One row per document and benchmark item whose words it holds.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``covered_words``,
    ``coverage`` and ``tiles`` for items covered by at least ``coverage``. Case
    and marks between words do not matter. An item shorter than two tiles must
    occur as a whole, since clean texts hold most words of a short question.

    Null, empty and wordless texts on either side match nothing. A document row
    without an id is reported with a null id; repeated rows are reported each.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    passes = max(1, -(-items.count() // PASS_ITEMS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = None
    for number in range(passes):
        rows = _leaks(docs, items.where(part == number), tile_words, coverage)
        found = rows if found is None else found.union(rows)
    return found


def _leaks(docs: DataFrame, items: DataFrame, tile_words: int, coverage: float) -> DataFrame:
    rows = items.toArrow()
    indexes = build_indexes(rows.column("item_id").to_pylist(), rows.column("text").combine_chunks(), tile_words)
    shared = docs.sparkSession.sparkContext.broadcast(indexes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [index.filter() for index in shared.value]
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for index, marks in zip(shared.value, filters, strict=True):
                yield _found(ids, batch.column("text"), index, marks, tile_words, coverage)

    schema = "doc_id long, item_id long, item_words int, covered_words int, coverage double, tiles int"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def build_indexes(item_ids: list[int | None], texts: pa.Array, tile_words: int) -> list[SeedIndex]:
    """A seed index of the items with at least ``tile_words`` words, and one for each shorter length."""
    hashed = []
    for data, text_bounds in text_chunks(texts):
        words = find_words(data, text_bounds, NOT_ALPHANUMERIC)
        hashes = words.hashes()
        hashed += [hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    indexes = []
    for width in range(1, tile_words + 1):
        chosen = [i for i, h in enumerate(hashed) if (len(h) >= width if width == tile_words else len(h) == width)]
        if not chosen:
            continue
        windows = [word_windows(hashed[i], width) for i in chosen]
        hashes = np.concatenate(windows)
        items = np.repeat(np.arange(len(chosen)), [len(w) for w in windows])
        places = np.concatenate([np.arange(len(w)) for w in windows])
        order = np.argsort(hashes, kind="stable")
        lengths = np.array([len(hashed[i]) for i in chosen])
        ids = [item_ids[i] for i in chosen]
        indexes.append(SeedIndex(ids, lengths, hashes[order], items[order], places[order], width))
    return indexes


def _found(
    ids: list[int | None], texts: pa.Array, index: SeedIndex, marks: np.ndarray, tile_words: int, coverage: float
) -> pa.RecordBatch:
    rows = []
    first_text = 0
    for data, text_bounds in text_chunks(texts):
        words = find_words(data, text_bounds, NOT_ALPHANUMERIC)
        windows = word_windows(words.hashes(), index.width)
        hits = np.flatnonzero(marks[windows & np.uint64(len(marks) - 1)])
        low = np.searchsorted(index.hashes, windows[hits], side="left")
        high = np.searchsorted(index.hashes, windows[hits], side="right")
        owners = np.searchsorted(words.bounds, hits, side="right") - 1
        real = (high > low) & (hits + index.width <= words.bounds[owners + 1])
        hits, low, high, owners = hits[real], low[real], high[real], owners[real]
        # One seed for each place in an item that has the words.
        times = high - low
        seeds = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        starts, owners, items = np.repeat(hits, times), np.repeat(owners, times), index.items[seeds]
        order = np.lexsort((items, owners))
        starts, owners, items, places = starts[order], owners[order], items[order], index.places[seeds][order]
        edges = np.flatnonzero((np.diff(owners) != 0) | (np.diff(items) != 0)) + 1
        for first, last in zip([0, *edges], [*edges, len(starts)], strict=True):
            if first == last:
                continue
            item = items[first]
            tiles = string_tiles(starts[first:last], places[first:last], index.width)
            covered = sum(length for _, _, length in tiles)
            total = int(index.item_words[item])
            if covered >= (total if total < 2 * tile_words else coverage * total):
                doc = ids[first_text + owners[first]]
                rows.append((doc, index.item_ids[item], total, covered, covered / total, len(tiles)))
        first_text += len(text_bounds) - 1
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int32()]
    names = ["doc_id", "item_id", "item_words", "covered_words", "coverage", "tiles"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def string_tiles(starts: np.ndarray, places: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy non-overlapping matches between a text and an item, longest first.

    Seeds are pairs of positions from which ``width`` words agree. Returns
    tiles as (position in the text, position in the item, words).
    """
    order = np.lexsort((starts, starts - places))
    starts, places = starts[order], places[order]
    # Seeds that follow each other on both sides are one longer match.
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(places) != 1)) + 1
    edges = [0, *breaks.tolist(), len(starts)]
    heap = [(-(b - a + width - 1), int(starts[a]), int(places[a])) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    heapq.heapify(heap)
    text_marks: set[int] = set()
    item_marks: set[int] = set()
    tiles = []
    while heap:
        length, start, place = heapq.heappop(heap)
        free = [start + i not in text_marks and place + i not in item_marks for i in range(-length)]
        if all(free):
            tiles.append((start, place, -length))
            text_marks.update(range(start, start - length))
            item_marks.update(range(place, place - length))
            continue
        # Parts between marked words may still be tiles of their own.
        run = 0
        for i, unmarked in enumerate([*free, False]):
            if unmarked:
                run += 1
                continue
            if run >= width:
                heapq.heappush(heap, (-run, start + i - run, place + i - run))
            run = 0
    return tiles
