"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier per
position, with weights for hashed byte trigrams, tells on which side the
language of a text lies. The language whose codeword has the least logistic
loss against all answers wins, so a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.factorization import row_sums
from crawlframe.llm.words import LOWER, NOT_ALPHANUMERIC, mix, text_chunks

# Training documents per language, at most: those with the smallest hash of
# their id.
TRAINING_ROWS = 1_000
GRAMS = 1 << 16
UNDETERMINED = "und"
# A prediction is flagged as ambiguous below this score.
CLEAR_SCORE = 0.6

# Digits, marks and spaces are alike; the rest is one of the letters' bytes.
_SYMBOLS = np.where(NOT_ALPHANUMERIC | ((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39)), 0x20, LOWER)
_PARTS = (mix(np.arange(1, 769, dtype=np.uint64)) & np.uint64(GRAMS - 1)).astype(np.int64).reshape(3, 256)[:, _SYMBOLS]


@dataclass
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray


def trigrams(data: np.ndarray) -> np.ndarray:
    """The hashed trigram that starts at each byte but the last two."""
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64)
    return (_PARTS[0][data[:-2]] + _PARTS[1][data[1:-1]] + _PARTS[2][data[2:]]) & (GRAMS - 1)


def codewords(classes: int, seed: int = 11) -> np.ndarray:
    """A row of +1 and -1 for each class, far apart from each other.

    Up to seven classes get every possible two-way split. More classes get
    random balanced splits, the best of several draws.
    """
    if classes <= 7:
        splits = np.arange(1, max(2, 1 << (classes - 1)))
        return np.stack([np.where(splits >> bit & 1, 1, -1) for bit in range(classes)])
    rng = np.random.default_rng(seed)
    width = 10 * int(np.ceil(np.log2(classes)))
    half = np.where(np.arange(classes) % 2, 1, -1)

    def draw() -> np.ndarray:
        return np.stack([rng.permutation(half) for _ in range(width)], axis=1)

    def closest(code: np.ndarray) -> int:
        return int((width - (code @ code.T - 2 * width * np.eye(classes, dtype=int)).max()) // 2)

    return max((draw() for _ in range(20)), key=closest)


def fit_language_id(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``TRAINING_ROWS`` documents per language.

    Rows with a null id, text or language are left out. With no rows left,
    every text is undetermined.
    """
    labelled = docs.where("doc_id is not null and text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= TRAINING_ROWS)
        .select("doc_id", "lang")
        .distinct()
    )
    counts = (
        labelled.select("doc_id", "lang", "text")
        .join(chosen, ["doc_id", "lang"])
        .groupBy("lang")
        .applyInArrow(_count_trigrams, "lang string, counts binary")
        .toPandas()
        .sort_values("lang")
    )
    languages = list(counts["lang"])
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((GRAMS, 0), dtype=np.float32))
    profiles = np.stack([np.frombuffer(x, dtype=np.int64) for x in counts["counts"]]) + 0.5
    profiles = profiles / profiles.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [[profiles[codes[:, bit] == side].mean(axis=0) if (codes[:, bit] == side).any() else profiles.mean(axis=0)
              for side in (1, -1)] for bit in range(codes.shape[1])]
    weights = np.stack([np.log(plus) - np.log(minus) for plus, minus in sides], axis=1)
    return LanguageModel(languages, codes, weights.astype(np.float32))


def _count_trigrams(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    counts = np.zeros(GRAMS, dtype=np.int64)
    for text in rows.column("text").to_pylist():
        counts += np.bincount(trigrams(np.frombuffer(text.encode(), dtype=np.uint8)), minlength=GRAMS)
    return pa.table({"lang": [key[0].as_py()], "counts": pa.array([counts.tobytes()], pa.binary())})


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every document.

    A null text or one without any letter is ``und`` with score 0. A text too
    short for a trigram gets the first language with the score of a guess.
    Repeated rows are judged each; only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _decode(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array(scores < CLEAR_SCORE),
                ],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predicted, schema)


def _decode(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    names: list[str] = []
    scores: list[np.ndarray] = []
    for data, text_bounds in text_chunks(texts):
        lettered = row_sums((_SYMBOLS[data] != 0x20).astype(np.float64), text_bounds) > 0
        plain = row_sums((data < 0x80).astype(np.float64) * (_SYMBOLS[data] != 0x20), text_bounds) > 0
        for row in np.flatnonzero(lettered & ~plain):
            # Only bytes outside ASCII: look whether any of them is a letter.
            lettered[row] = any(map(str.isalpha, data[text_bounds[row] : text_bounds[row + 1]].tobytes().decode()))
        if not model.languages:
            names += [UNDETERMINED] * len(lettered)
            scores.append(np.zeros(len(lettered)))
            continue
        # Trigrams that reach into the next text have no weight.
        grams = np.concatenate([trigrams(data), np.zeros(min(2, len(data)), dtype=np.int64)])
        votes = model.weights[grams]
        for back in (1, 2):
            ends = text_bounds[1:] - back
            votes[ends[ends >= text_bounds[:-1]]] = 0
        answers = row_sums(votes, text_bounds)
        losses = np.logaddexp(0, -answers[:, None, :] * model.codewords[None]).sum(axis=2)
        shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
        shares /= shares.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        names += [model.languages[i] if known else UNDETERMINED for i, known in zip(best, lettered, strict=True)]
        scores.append(np.where(lettered, shares.max(axis=1), 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)
