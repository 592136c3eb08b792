"""Toxicity scores: a factorisation machine over hashed terms.

Terms are the words of a text and their beginnings, so inflected forms of a
known insult count too. The pairwise part learns terms that are harmful only
together, such as an insult next to the mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlframe.llm.classifiers import FEATURES, fit_on_labels, score_texts
from crawlframe.llm.factorization import FactorizationMachine
from crawlframe.llm.words import NOT_ALPHANUMERIC, find_words, text_chunks

# Bytes of a word's beginnings that are terms of their own.
BEGINNINGS = (4, 5, 6)


def hashed_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed terms of each text; null and wordless texts have none."""
    for data, text_bounds in text_chunks(texts):
        words = find_words(data, text_bounds, NOT_ALPHANUMERIC)
        terms = [words.hashes()]
        for length in BEGINNINGS:
            terms.append(words.hashes(np.minimum(words.ends, words.starts + length)) + np.uint64(length))
        terms = (np.stack(terms, axis=1) & np.uint64(FEATURES - 1)).astype(np.int32)
        for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield np.unique(terms[first:last])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic") -> FactorizationMachine:
    """Learn from ``labels`` (``doc_id`` and a 0/1 label) and the whole texts they mark."""
    return fit_on_labels(docs, labels, label_col, hashed_terms)


def toxicity_scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` for every document.

    Null, empty and wordless texts get the score of a text without any known
    term, which is low. Repeated rows are scored each; only ``doc_id`` and
    ``text`` are read.
    """
    return score_texts(docs, model, hashed_terms)
