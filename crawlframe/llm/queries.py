"""Corpus jobs over a folder of tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import posixpath
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.classifiers import held_out
from crawlframe.llm.decontaminate import leaked_items
from crawlframe.llm.exact_dedup import exact_duplicates
from crawlframe.llm.hard_negatives import hard_negatives
from crawlframe.llm.language_id import fit_language_id, predict_language
from crawlframe.llm.manifest import leaf_digest, merkle_manifest
from crawlframe.llm.near_dedup import near_duplicates
from crawlframe.llm.packing import pack_sequences
from crawlframe.llm.pseudonyms import pseudonymise_texts
from crawlframe.llm.quality import fit_quality, quality_scores
from crawlframe.llm.token_counts import count_tokens
from crawlframe.llm.top_k import top_k
from crawlframe.llm.toxicity import fit_toxicity, toxicity_scores
from crawlframe.llm.warc import capture_index, write_archives
from crawlframe.session import ensure_checkpoint_dir
from crawlframe.sources.tables import table_path

# Tokens that fit into one training sequence.
TOKEN_LIMIT = 1_024

# When the stored pages were captured; the table itself has no time.
CAPTURED_AT = "2026-01-01 00:00:00"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels outside the held-out fifth."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scored = toxicity_scores(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels outside the held-out fifth."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scored = quality_scores(docs, fit_quality(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, similarity_percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by inner product, of every twentieth embedding among all others."""
    return top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item they cover."""
    return leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return pack_sequences(read(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary of 50,000 entries.

    The vocabulary file is taken from ``tokenizer_dir``, by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text"), file)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def hide_personal_data(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms, and how many values that were."""
    return pseudonymise_texts(read(spark, data_dir, "documents"), key, count_col="n_replaced")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out third."""
    docs = read(spark, data_dir, "documents")
    held = held_out(folds=3, fold=1)
    predicted = predict_language(docs, fit_language_id(docs.where(~held)))
    return predicted.select("doc_id", held.alias("held_out"), "lang_pred", "score", "ambiguous")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and return their ordered capture history."""
    folder = posixpath.join(ensure_checkpoint_dir(spark), f"archives-{uuid.uuid4().hex}")
    write_archives(read(spark, data_dir, "pages"), folder, F.lit(CAPTURED_AT).cast("timestamp"))
    history = capture_index(spark, folder)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return history.select(*first, "url_key", "captured_at", "range_no", "place")


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are equal but for white space, and which of each group stays."""
    groups = exact_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with every seventh label moved on by one.

    The moved labels stand in for labelling errors, which make true neighbours look like negatives.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all documents into one root, then check them with every fifth text changed to lower case."""
    docs = read(spark, data_dir, "documents")
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", upper, lower))
    row = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.col("source").alias("tree"),
        F.col("doc_id").cast("long").alias("id"),
        leaf_digest(*row, F.col("text")).alias("leaf"),
        leaf_digest(*row, F.coalesce(changed, F.col("text"))).alias("current"),
    )
    names = ["leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified"]
    return merkle_manifest(leaves).select(F.col("id").alias("doc_id"), *names)
