"""Word and shingle hashing over whole Arrow columns of text.

Words are found and hashed for many texts at once with numpy, straight on
the UTF-8 bytes. A span's hash is the difference of two prefix sums of a
polynomial, so the hash of any prefix or n-gram costs one subtraction.
Letters A to Z are read as lower case; other letters are compared as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in chunks of about this many bytes, so that the work
# arrays stay small however large the Arrow batch is. Hashing takes some 50
# times the memory of a chunk, in every Python worker of an executor.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Every ASCII byte that is neither a letter nor a digit; bytes of letters
# outside ASCII stay inside words.
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if length <= CHUNK_BYTES * 2 and len(cls.up) < CHUNK_BYTES * 2:
            length = CHUNK_BYTES * 2
        if len(cls.up) >= length:
            return cls.up, cls.down
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(length, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if length <= CHUNK_BYTES * 2:
            cls.up, cls.down = tables
        return tables[0], tables[1]


@dataclass
class Words:
    """The words of a run of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    _sums: np.ndarray | None = None

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """A hash of each word, or of its beginning when earlier ``ends`` are given."""
        up, down = _Powers.get(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * up[: len(self.data)], out=self._sums[1:])
        ends = self.ends if ends is None else ends
        spans = (self._sums[ends] - self._sums[self.starts]) * down[self.starts]
        return mix(spans + (ends - self.starts).astype(np.uint64))


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of the texts, chunk by chunk, with the bounds of each text; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, text_bounds: np.ndarray, separators: np.ndarray = ASCII_SPACE) -> Words:
    """Maximal runs of bytes that are no separators; no word spans two texts."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[text_bounds] = True
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    ends = np.flatnonzero(inside & (~after[1:] | edge[1:])) + 1
    return Words(data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))


def word_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    rolled = hashes[:n].copy()
    for step in range(1, width):
        rolled *= np.uint64(_BASE)
        rolled += hashes[step : step + n]
    return mix(rolled)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct word shingles of each text, as 64-bit hashes.

    A text with fewer words than ``width`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    for data, text_bounds in text_chunks(texts):
        words = find_words(data, text_bounds)
        hashes = words.hashes()
        windows = word_windows(hashes, width)
        for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            if last - first >= width:
                yield np.unique(windows[first : last - width + 1])
            else:
                yield word_windows(hashes[first:last], max(1, last - first))
