"""Jobs that write their results: the crawl batch, ingest, fetch lists, exports and records.

Every writer is safe to rerun: appends go to a folder per batch id, and
snapshots are new folders switched to only after they are complete.
"""

from __future__ import annotations

import posixpath
import re
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from crawlframe.operators import cache as cache_ops
from crawlframe.operators import reports
from crawlframe.operators.counters import instance_counters
from crawlframe.operators import sessions as sess
from crawlframe.plans import pages as page_jobs
from crawlframe.plans.context import Crawl
from crawlframe.plans.sessions import assigned, cookies_of, jars_after, write_request_log_rows
from crawlframe.sources.requests import normalise_requests, write_ingested
from crawlframe.sources.sinks import (
    append_batch,
    read_snapshot,
    snapshot_pointer,
    write_json_lines,
    write_lines,
    write_snapshot,
)
from crawlframe.sources.snapshots import bad_snapshot_times, ingest_snapshots


def batch_id_of(*tables: DataFrame) -> str:
    """An id made of everything the tables hold, so a rerun has the same one and any other load has not.

    Rows are hashed one by one and the hashes added up, so neither their order
    nor their files matter.
    """
    marks = []
    for table in tables:
        # Maps cannot be hashed; their sorted entries can.
        columns = [
            F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, MapType) else F.col(f.name)
            for f in table.schema
        ]
        total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")
        row = table.agg(F.count(F.lit(1)).cast("string"), F.coalesce(total, F.lit("0"))).first()
        marks += [row[0], row[1]]
    return md5("/".join(marks).encode()).hexdigest()[:16]


def run_crawl_batch(spark: SparkSession, data_dir: str, out_dir: str, batch_id: str | None = None) -> dict:
    """Route one batch of captured requests and write everything it produces.

    Rules are validated before any request is read. The batch goes on from
    the stored responses, sessions and cookies that earlier batches left under
    ``out_dir`` and replaces them by new snapshots. The log, the cookies sent,
    counters and summary lines are appended per batch, so rerunning a batch
    does not duplicate rows.
    """
    crawl = Crawl(spark, data_dir)
    crawl.rules
    cache_dir, session_dir, jar_dir = (posixpath.join(out_dir, name) for name in ("cache", "sessions", "cookies"))
    requests = crawl.table("crawl_requests")
    bid = batch_id or batch_id_of(requests, crawl.table("crawl_responses"))
    store_id, store = _before(spark, cache_dir, bid)
    sessions_id, sessions = _before(spark, session_dir, bid)
    jars_id, jars = _before(spark, jar_dir, bid)
    if sessions is not None:
        crawl.known_sessions = sessions
    seeds = None if store is None else store.select("instance", "gid", "stored_at", "stored_rid", "status_code")
    routed = crawl.routed(requests, seeds).checkpoint()
    log_rows = write_request_log_rows(crawl, routed, store)
    append_batch(log_rows, posixpath.join(out_dir, "log"), bid, partition_by=("instance", "date"), sort_by=("rid",))
    new_store = cache_ops.store_responses(routed, crawl.table("crawl_responses"), existing=store)
    write_snapshot(new_store.checkpoint(), cache_dir, bid, base_id=store_id)
    append_batch(cookies_of(crawl, routed, jars), posixpath.join(out_dir, "cookies_sent"), bid)
    write_snapshot(sess.build_sessions(assigned(crawl, routed), crawl.known_sessions), session_dir, bid, sessions_id)
    write_snapshot(jars_after(crawl, routed, jars), jar_dir, bid, jars_id)
    append_batch(instance_counters(routed), posixpath.join(out_dir, "counters"), bid)
    write_lines(reports.summary_lines(routed), "line", posixpath.join(out_dir, "summary", f"batch={bid}"))
    return {"batch": bid, "routed": routed}


def _before(spark: SparkSession, folder: str, batch_id: str) -> tuple[str | None, DataFrame | None]:
    """Id and rows of the snapshot that a batch goes on from.

    A rerun of the batch that wrote the current snapshot starts again from
    that snapshot's base.
    """
    current, base = snapshot_pointer(spark, folder)
    found = base if current == batch_id else current
    return found, read_snapshot(spark, folder, found)


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Normalised requests partitioned by instance and date, plus the quarantine of unusable rows.

    Every load goes to folders of its own, so different loads add up and a
    repeated one changes nothing.
    """
    requests = Crawl(spark, data_dir).table("crawl_requests")
    write_ingested(normalise_requests(requests), out_dir, batch_id_of(requests))


def run_snapshot_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Parsed counter snapshots and a report of rows whose times do not parse."""
    raw = Crawl(spark, data_dir).table("instance_snapshots").dropDuplicates()
    bid = batch_id_of(raw)
    append_batch(ingest_snapshots(raw), posixpath.join(out_dir, "snapshots"), bid)
    append_batch(bad_snapshot_times(raw), posixpath.join(out_dir, "bad_snapshot_times"), bid)


def run_fetch_list(spark: SparkSession, data_dir: str, out_dir: str, cut: str) -> None:
    """Write the list of requests from ``cut`` on that still need fetching; the store is only read."""
    from crawlframe.plans.cache import earlier_store

    crawl = Crawl(spark, data_dir)
    store = earlier_store(crawl, cut)
    later = crawl.prepared(crawl.requests_from(cut)).dropDuplicates(["rid"])
    batch = later.where(~(F.col("interceptions_enabled") & F.col("matched_priority").isNotNull()))
    planned = cache_ops.plan_fetches(batch, store)
    bid = f"{batch_id_of(crawl.table('crawl_requests'), crawl.table('crawl_responses'))}-{re.sub('[^0-9TZ]', '', cut)}"
    append_batch(planned.select("rid", "instance", "ts", "gid", "method", "url"), posixpath.join(out_dir, "fetch_list"), bid)


def run_export(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    crawl = Crawl(spark, data_dir)
    exported = reports.export_content(crawl.routed(), crawl.table("crawl_responses"))
    bid = batch_id_of(crawl.table("crawl_requests"), crawl.table("crawl_responses"))
    append_batch(exported, posixpath.join(out_dir, "export"), bid)


def run_page_records(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Scraped records as JSON lines: one per saved page, one per quote, and one per stored response."""
    crawl = Crawl(spark, data_dir)
    saved, answered = (batch_id_of(crawl.table(name)) for name in ("saved_pages", "crawl_responses"))
    for name, job, batch in (
        ("records", page_jobs.extract_page_records, saved),
        ("items", page_jobs.scrape_page_items, saved),
        ("replayed", page_jobs.replay_scraper, answered),
    ):
        write_json_lines(job(spark, data_dir), posixpath.join(out_dir, name, f"batch={batch}"))


def run_sessions(spark: SparkSession, data_dir: str, out_dir: str, snapshot_id: str) -> None:
    """Merge new sticky sessions into the session table as a new snapshot."""
    crawl = Crawl(spark, data_dir)
    folder = posixpath.join(out_dir, "sessions")
    base_id, sessions = _before(spark, folder, snapshot_id)
    if sessions is not None:
        crawl.known_sessions = sessions
    write_snapshot(sess.build_sessions(assigned(crawl), crawl.known_sessions), folder, snapshot_id, base_id)
