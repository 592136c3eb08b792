"""What reaches the streaming jobs: requests that arrive in time, and answers.

A request is *late* when its ``ts`` is more than ten minutes before the greatest
``ts`` of all rows earlier in the stream (file order, then row position). This
rule depends on single rows, not on micro-batches, so it is applied first: rows
in time go to one table, late ones to a report. From there on, Spark's own
watermarks, joins and keyed state do the work.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.schemas import TABLES
from crawlframe.sources.sinks import write_once
from crawlframe.sources.tables import read_stream

DELAY_S = 600
CHUNK_ROWS = 1 << 16
ANSWER_COLUMNS = ("rid", "response_ts", "status_code", "content_length", "response_headers")
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Every partition of a stream's state is committed with several files in each micro-batch, however
# few rows it has, so streams that hold state get only so many for each core.
STATE_PARTITIONS_PER_CORE = 2
# Id of the rows that end a stream.
END = ""


def read_written(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows below ``folder``, or None where nothing was written; a failed read is an error."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(folder)
    except AnalysisException as error:
        # The second stands for a folder without data files.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def late_flags(rows: DataFrame, carry_max, delay_s: int = DELAY_S) -> DataFrame:
    """Flag rows whose ts is more than ``delay_s`` before the greatest earlier ts in file order.

    The running maximum needs no global sort: the stream is cut into chunks of
    rows, chunk maxima are combined on the small chunk table, and each chunk
    finishes its own running maximum.
    """
    order = ["_mtime", "_file", "_chunk"]
    rows = rows.withColumn("_chunk", F.floor(F.col("_row") / F.lit(CHUNK_ROWS)))
    chunks = rows.groupBy(*order).agg(F.max("ts").alias("_cmax"))
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_carry", F.max("_cmax").over(before))
    within = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    flagged = rows.join(chunks.select(*order, "_carry"), order).withColumn(
        "_prev", F.greatest(F.max("ts").over(within), F.col("_carry"), F.lit(carry_max).cast("timestamp"))
    )
    late = F.coalesce(F.col("ts") < F.col("_prev") - F.expr(f"INTERVAL {delay_s} SECONDS"), F.lit(False))
    return flagged.withColumn("_late", late)


class Arrivals:
    """Requests in time and answers of one streaming run, each kept in a table that grows by micro-batch."""

    def __init__(self, spark: SparkSession, data_dir: str, run_dir: str, delay_s: int = DELAY_S):
        self.spark, self.data_dir, self.run_dir, self.delay_s = spark, data_dir, run_dir, delay_s
        self.kept_dir, self.late_dir, self.answers_dir, self.newest_dir = (
            posixpath.join(run_dir, name) for name in ("kept", "late", "answers", "newest")
        )

    def take(self) -> None:
        """Take in everything available now."""
        requests = read_stream(self.spark, self.data_dir, "crawl_requests").select(
            "*",
            F.col("_metadata.file_modification_time").alias("_mtime"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
        answers = read_stream(self.spark, self.data_dir, "crawl_responses").select(*ANSWER_COLUMNS)
        run_stream(requests, posixpath.join(self.run_dir, "checkpoints", "requests"), self._sort_out)
        run_stream(
            answers, posixpath.join(self.run_dir, "checkpoints", "answers"),
            lambda rows, batch: write_once(rows, posixpath.join(self.answers_dir, str(batch))),
        )

    def _sort_out(self, rows: DataFrame, batch: int) -> None:
        newest = read_written(self.spark, self.newest_dir)
        newest = newest and newest.where(F.col("batch") < batch).agg(F.max("ts")).first()[0]
        flagged = late_flags(rows, newest, self.delay_s).checkpoint()
        columns = TABLES["crawl_requests"].fieldNames()
        write_once(flagged.where("_late").select(*columns), posixpath.join(self.late_dir, str(batch)))
        write_once(flagged.where("not _late").select(*columns), posixpath.join(self.kept_dir, str(batch)))
        seen = flagged.agg(F.max("ts").alias("ts"), F.lit(batch).alias("batch"))
        write_once(seen, posixpath.join(self.newest_dir, str(batch)))

    def close(self) -> None:
        """End the stream, so that nothing waits any longer; no rows may follow.

        Each table gets two rows of later days. The second takes the watermark
        past the first, which thus comes out of every job after all true rows.
        """
        times = [(self.newest_dir, "ts"), (self.answers_dir, "response_ts")]
        found = [(read_written(self.spark, folder), column) for folder, column in times]
        newest = [rows.agg(F.unix_micros(F.max(column))).first()[0] for rows, column in found if rows is not None]
        last = max((ts for ts in newest if ts is not None), default=0)
        ends = self.spark.range(1, 3).select(F.lit(END).alias("rid"), F.timestamp_micros(F.lit(last) + F.col("id") * 86_400_000_000).alias("ts"))
        for folder, time, schema in (
            (self.kept_dir, "ts", TABLES["crawl_requests"]),
            (self.answers_dir, "response_ts", self._answer_schema()),
        ):
            given = {"rid": F.col("rid"), "instance": F.lit(END), time: F.col("ts")}
            columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
            write_once(ends.select(*columns).coalesce(1), posixpath.join(folder, "end"))

    def _answer_schema(self):
        schema = TABLES["crawl_responses"]
        return type(schema)([schema[name] for name in ANSWER_COLUMNS])

    def requests(self) -> DataFrame:
        """The stream of requests in time."""
        return self._stream(self.kept_dir, TABLES["crawl_requests"], "ts")

    def answers(self) -> DataFrame:
        """The stream of answers."""
        return self._stream(self.answers_dir, self._answer_schema(), "response_ts")

    def _stream(self, folder: str, schema, time: str) -> DataFrame:
        rows = self.spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        # A row exactly at the limit is in time, but Spark counts it as late.
        return rows.withWatermark(time, f"{self.delay_s + 1} seconds")

    def late_rows(self) -> DataFrame | None:
        return read_written(self.spark, self.late_dir)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started within hold their state in few partitions, and in no more than the session has for a shuffle.

    A stream keeps the number that it first started with.
    """
    given = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(given), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, given)


def run_stream(rows: DataFrame, checkpoint: str, write, mode: str = "append") -> None:
    """Hand everything available now to ``write(rows, batch)``, then stop; progress is kept in the checkpoint."""
    stream = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()


def run_to_table(rows: DataFrame, checkpoint: str, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append everything available now to the table at ``path``, each row exactly once."""
    stream = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    stream = stream.partitionBy(*partition_by) if partition_by else stream
    with state_partitions(rows.sparkSession):
        started = stream.trigger(availableNow=True).start()
    started.awaitTermination()
