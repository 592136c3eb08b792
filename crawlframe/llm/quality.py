"""Quality scores: a factorisation machine over words, structure and size.

Besides its hashed words a text is described by levels of simple statistics:
its length, capitals, symbols, digits, line and word repetition. Pairs of
levels and words carry weights of their own, for instance many symbols in a
short text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlframe.llm.classifiers import FEATURES, fit_on_labels, score_texts
from crawlframe.llm.factorization import FactorizationMachine, row_sums
from crawlframe.llm.words import find_words, mix, text_chunks

_CODES = np.arange(256)
_UPPER = (_CODES >= 0x41) & (_CODES <= 0x5A)
_DIGIT = (_CODES >= 0x30) & (_CODES <= 0x39)
_LOWER = (_CODES >= 0x61) & (_CODES <= 0x7A)
_SENTENCE = np.isin(_CODES, [0x2C, 0x2E])
_SYMBOL = (_CODES > 0x20) & (_CODES < 0x7F) & ~(_UPPER | _DIGIT | _LOWER | _SENTENCE)
_BREAK = _CODES == 0x0A
_NO_BREAK = np.ones(256, dtype=bool)
_NO_BREAK[0x0A] = False

# Levels per statistic.
LEVELS = 16


def structure_levels(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of texts: a matrix of statistic levels, and the hashed words with their text bounds."""
    for data, text_bounds in text_chunks(texts):
        words = find_words(data, text_bounds)
        lines = find_words(data, text_bounds, ~_NO_BREAK)
        hashes, line_hashes = words.hashes(), lines.hashes()
        sizes = np.maximum(np.diff(text_bounds), 1)
        counts = np.maximum(np.diff(words.bounds), 1)
        same = np.zeros(len(hashes))
        same[1:] = hashes[1:] == hashes[:-1]
        shares = [row_sums(kind[data].astype(np.float64), text_bounds) / sizes for kind in (_UPPER, _SYMBOL, _DIGIT)]
        shares.append(row_sums(same, words.bounds) / counts)
        for values, bounds in ((hashes, words.bounds), (line_hashes, lines.bounds)):
            distinct = [len(np.unique(values[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            shares.append(1 - np.array(distinct) / np.maximum(np.diff(bounds), 1))
        levels = [np.sqrt(np.clip(share, 0, 1)) * (LEVELS - 1) for share in shares]
        levels += [np.log2(sizes), np.log2(counts), sizes / counts]
        yield np.clip(np.stack(levels, axis=1), 0, LEVELS - 1).astype(np.int64), hashes, words.bounds


def quality_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed features of each text: its words and one level per statistic."""
    mask = np.uint64(FEATURES - 1)
    for levels, hashes, bounds in structure_levels(texts):
        named = levels + np.arange(1, levels.shape[1] + 1) * 1000
        fixed = mix(named.astype(np.uint64)) & mask
        words = (hashes & mask).astype(np.int32)
        for row, first, last in zip(fixed.astype(np.int32), bounds[:-1], bounds[1:], strict=True):
            yield np.unique(np.concatenate([row, words[first:last]]))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> FactorizationMachine:
    """Learn from ``labels`` (``doc_id`` and a 0/1 label) and the whole texts they mark."""
    return fit_on_labels(docs, labels, label_col, quality_features)


def quality_scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` for every document; higher means better.

    Null and empty texts are scored by their statistics alone. Repeated rows
    are scored each; only ``doc_id`` and ``text`` are read.
    """
    return score_texts(docs, model, quality_features)
