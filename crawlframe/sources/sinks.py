"""Writers that never delete: write-once folders, snapshot folders with an append-only pointer log.

Outputs are deterministic functions of their inputs, so a folder whose
write completed (it holds ``_SUCCESS``) is left as it is when a job or a
micro-batch is replayed; otherwise the rows are appended. Spark's commit
protocol only publishes files when a write commits, so a failed attempt
leaves nothing behind for the retry to duplicate.
"""

from __future__ import annotations

import posixpath
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTERS = "_pointers"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; loading a missing path fails when the reader resolves it."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException:
        return False
    return True


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` has committed."""
    return _fs_exists(spark, posixpath.join(path, "_SUCCESS"))


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there; returns whether it wrote."""
    if completed(df.sparkSession, path):
        return False
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return True


def append_batch(df: DataFrame, folder: str, batch_id: str, partition_by: tuple[str, ...] = (),
                 sort_by: tuple[str, ...] = ()) -> str:
    """Append one batch under ``folder/batch=<id>``; replaying the batch adds nothing.

    Rows are range-partitioned on the partition and sort keys, so a hot
    (instance, date) is spread over several files, each sorted.
    """
    path = posixpath.join(folder, f"batch={batch_id}")
    keys = [*partition_by, *sort_by]
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    write_once(out, path, partition_by=partition_by)
    return path


def write_snapshot(df: DataFrame, folder: str, snapshot_id: str, base_id: str | None = None) -> str:
    """Write a snapshot folder once, then record it as current in the append-only pointer log.

    The snapshot being read (``base_id``) is never written to.
    """
    if snapshot_id == base_id:
        raise ValueError("a snapshot cannot replace the snapshot it is built from")
    path = posixpath.join(folder, f"snapshot={snapshot_id}")
    write_once(df, path)
    spark = df.sparkSession
    if _recorded(spark, folder, snapshot_id):
        # A rerun of an older batch must not undo the snapshots that came after it.
        return path
    entry = spark.createDataFrame(
        [(snapshot_id, base_id, time.time_ns())], "snapshot string, base string, recorded_ns long"
    )
    entry.coalesce(1).write.mode("append").json(posixpath.join(folder, POINTERS))
    return path


def _recorded(spark: SparkSession, folder: str, snapshot_id: str) -> bool:
    """Whether the snapshot has been current before."""
    log = posixpath.join(folder, POINTERS)
    if not _fs_exists(spark, log):
        return False
    entries = spark.read.schema("snapshot string").json(log)
    return not entries.where(F.col("snapshot") == snapshot_id).isEmpty()


def snapshot_pointer(spark: SparkSession, folder: str) -> tuple[str | None, str | None]:
    """(current snapshot id, the id it was built from); (None, None) before the first snapshot."""
    log = posixpath.join(folder, POINTERS)
    if not _fs_exists(spark, log):
        return None, None
    row = (
        spark.read.schema("snapshot string, base string, recorded_ns long").json(log)
        .orderBy(F.desc("recorded_ns")).limit(1).first()
    )
    return (row["snapshot"], row["base"]) if row else (None, None)


def read_snapshot(spark: SparkSession, folder: str, snapshot_id: str | None) -> DataFrame | None:
    if snapshot_id is None:
        return None
    return spark.read.parquet(posixpath.join(folder, f"snapshot={snapshot_id}"))


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    """The snapshot the pointer log names last, or ``None`` when there is none yet."""
    return read_snapshot(spark, folder, snapshot_pointer(spark, folder)[0])


def write_lines(df: DataFrame, column: str, path: str) -> None:
    write_once(df.select(F.col(column).cast("string")), path, fmt="text")


def write_json_lines(df: DataFrame, path: str) -> None:
    write_once(df, path, fmt="json")
