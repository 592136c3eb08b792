"""Declared-schema scans of the input tables.

Every table is read as Parquet with its schema from ``crawlframe.schemas``,
so a changed file fails loudly instead of being silently re-typed, and
Spark can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

from crawlframe.schemas import TABLES

# What a stream takes in at once.
BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Open one input table as a file stream with its declared schema.

    A micro-batch takes files up to ``max_bytes``, and one file at least: each
    batch has a fixed cost, which many small files would otherwise multiply.
    A table stored as a single file is streamed from its folder with a name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", max_bytes)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
