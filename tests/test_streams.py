"""Streaming jobs equal their batch definition over kept rows, also across a restart."""

import datetime as dt
import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from crawlframe.sources.tables import read_stream
from crawlframe.streaming.arrivals import read_written, run_stream, run_to_table

from brute_force import kept_rows

TABLES = ["crawl_responses", "intercept_rules", "instance_settings", "proxy_lines", "agent_pool", "known_sessions"]


def split_folder(src, dst, parts=3):
    os.makedirs(dst)
    for t in TABLES:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, "crawl_requests.parquet"))
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        files.append((f"part-{i}.parquet", table.slice(i * step, step)))
    return table, files


def put(folder, name, rows, when, table="crawl_requests"):
    path = os.path.join(folder, f"{table}.parquet", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(rows, path)
    os.utime(path, (when, when))


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


COUNTER_COLS = ["instance", "requests", "successful_requests", "failed_requests", "intercepted_requests", "cache_hits",
                "cache_sets"]


class HeldState:
    """State of one key between calls, as Spark hands it to ``decide``."""

    exists = hasTimedOut = False
    timeout = None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, ms):
        self.timeout = ms


def test_small_files_share_a_batch(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    whole, files = split_folder(sf001, data, parts=5)
    for nth, file in enumerate(files):
        put(data, *file, when=1_000_000 + nth)
    for name, options, expected in (("shared", {}, 1), ("single", {"max_bytes": 1}, 5)):
        sizes = []
        rows = read_stream(spark, data, "crawl_requests", **options)
        run_stream(rows, str(tmp_path / name), lambda batch, _: sizes.append(batch.count()))
        assert len(sizes) == expected and sum(sizes) == whole.num_rows


def test_streams_hold_their_state_in_few_partitions(spark, tmp_path):
    given = spark.conf.get("spark.sql.shuffle.partitions")
    # Made-up rows, each of them twice.
    spark.range(100).selectExpr("id % 50 AS id").write.parquet(str(tmp_path / "rows"))
    rows = spark.readStream.schema("id long").parquet(str(tmp_path / "rows")).dropDuplicates(["id"])
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run_to_table(rows, str(tmp_path / "progress"), str(tmp_path / "table"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", given)
    assert spark.read.parquet(str(tmp_path / "table")).count() == 50
    held = [name for name in os.listdir(tmp_path / "progress" / "state" / "0") if name.isdigit()]
    assert len(held) == 2 * spark.sparkContext.defaultParallelism


def test_unreadable_tables_are_an_error(spark, tmp_path):
    folder = tmp_path / "state"
    assert read_written(spark, str(folder)) is None
    (folder / "0").mkdir(parents=True)
    assert read_written(spark, str(folder)) is None
    # Made up for the test: not a Parquet file.
    (folder / "0" / "part-0.parquet").write_bytes(b"damaged file, not Parquet")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        read_written(spark, str(folder))


def kept_folder(src, dst):
    """A copy of ``src`` whose requests are exactly the rows a stream keeps."""
    os.makedirs(dst)
    for name in os.listdir(src):
        if name != "crawl_requests.parquet":
            os.symlink(os.path.join(src, name), os.path.join(dst, name))
    table = pq.read_table(os.path.join(src, "crawl_requests.parquet"))
    keep = {r["rid"] for r in kept_rows(table.to_pylist())}
    mask = pa.array([rid in keep for rid in table.column("rid").to_pylist()])
    pq.write_table(table.filter(mask), os.path.join(dst, "crawl_requests.parquet"))
