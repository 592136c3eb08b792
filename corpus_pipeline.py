"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns of the documents table.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.decontaminate import leaked_items
from crawlframe.llm.lineage import settle, settle_ids
from crawlframe.llm.near_dedup import near_duplicates
from crawlframe.llm.packing import pack_sequences
from crawlframe.llm.pseudonyms import pseudonymise_texts
from crawlframe.llm.queries import read
from crawlframe.llm.toxicity import fit_toxicity, toxicity_scores
from crawlframe.session import ensure_checkpoint_dir

# Documents are rejected from this toxicity score on.
TOXIC_SCORE = 0.5
# Documents are dropped for a benchmark item of which they hold so many words
# at least; shorter passages are everyday phrases.
LEAKED_WORDS = 8


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among the rejected ones; null ids stay."""
    ids = settle_ids(rejected.select(F.col("doc_id").cast("long")).distinct())
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = fit_toxicity(docs, read(spark, data_dir, "labels"))
    return without(docs, toxicity_scores(docs, model).where(F.col("score") >= TOXIC_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id are copies too: one of them stays.
    """
    groups = settle(near_duplicates(docs))
    single = without(docs, groups.where(~F.col("kept")))
    repeated = settle(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():
        return single
    once = single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(single, repeated).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ``LEAKED_WORDS`` or more words of a leaked benchmark item."""
    leaks = leaked_items(docs, read(spark, data_dir, "benchmark"))
    return without(docs, leaks.where(F.col("covered_words") >= LEAKED_WORDS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by linked pseudonyms of the same format."""
    return pseudonymise_texts(docs, key="corpus")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every remaining document in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the last one's result."""
    folder = posixpath.join(ensure_checkpoint_dir(spark), f"pipeline-{uuid.uuid4().hex}")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
