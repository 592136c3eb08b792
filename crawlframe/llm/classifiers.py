"""Fit a factorisation machine on labelled documents and score whole texts with it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.factorization import FactorizationMachine, fit

# Labelled documents that a model is fitted on, at most. They are the rows
# with the smallest hash of their id, so the same documents at every run.
TRAINING_ROWS = 6_000

# Texts whose features are held and scored together.
SCORED_ROWS = 256

# Hashed features share this many weights.
FEATURES = 1 << 18

# Maps an Arrow array of texts to the features of each text.
Featurizer = Callable[[pa.Array], Iterator[np.ndarray]]


def held_out(id_col: str = "doc_id", folds: int = 5, fold: int = 0) -> F.Column:
    """Whether a document is kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, label_col: str, features: Featurizer) -> FactorizationMachine:
    """Fit on at most ``TRAINING_ROWS`` of the labelled documents, in one task; only the model reaches the driver.

    ``labels`` has ``doc_id`` and the label (0 or 1). Rows without an id or a
    valid label are left out; of several labels for one id the higher counts.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("label_id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("label_id"), "label_id")
        .limit(TRAINING_ROWS)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("label_id"), "text").join(F.broadcast(sample), "label_id")
    rows = texts.mapInArrow(
        lambda batches: _training_rows(batches, features), "label_id long, label int, features binary"
    )
    row = rows.repartition(1).mapInArrow(_fitted, "bias double, weights binary, factors binary").first()
    weights, factors = (np.frombuffer(row[name], dtype=np.float32) for name in ("weights", "factors"))
    return FactorizationMachine(row["bias"], weights, factors.reshape(len(weights), -1))


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = sorted((row["label_id"], row["features"], row["label"]) for batch in batches for row in batch.to_pylist())
    rows = [np.frombuffer(features, dtype=np.int32) for _, features, _ in found]
    bounds = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int64)
    joined = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int32)
    model = fit(joined, bounds, np.array([label for _, _, label in found], dtype=np.float64), FEATURES)
    yield pa.RecordBatch.from_pydict(
        {"bias": [float(model.bias)], "weights": [model.weights.tobytes()], "factors": [model.factors.tobytes()]}
    )


def _training_rows(batches: Iterator[pa.RecordBatch], features: Featurizer) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([x.tobytes() for x in features(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label_id"), batch.column("label"), found], ["label_id", "label", "features"]
        )


def score_texts(docs: DataFrame, model: FactorizationMachine, features: Featurizer) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), SCORED_ROWS):
                part = batch.slice(first, SCORED_ROWS)
                found = list(features(part.column("text")))
                bounds = np.cumsum([0, *map(len, found)])
                scores = pa.array(shared.value.scores(np.concatenate(found), bounds), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
